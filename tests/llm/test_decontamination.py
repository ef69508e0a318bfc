"""Tests comparing spaced-seed search with brute-force alignment of all document-item pairs."""

from itertools import product
from random import Random

from tests.llm.corpus import (
    assert_extra_columns_survive,
    documents,
    random_words,
    replace_words,
    text_of,
)
from tests.support import assert_same_rows, create_df, rows
from tierwatch.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"

# Maximum substitutions tolerated by the default masks, keyed by window length.
ALLOWED_SUBSTITUTIONS = {
    6: 0,
    7: 0,
    8: 0,
    9: 1,
    10: 1,
    11: 1,
    12: 1,
    13: 2,
    14: 2,
    15: 2,
    16: 3,
}


def overlaps(words, item):
    size, words = min(len(item), 16), ["", "", "", *words, "", "", ""]
    starts = product(range(len(words) - size + 1), range(len(item) - size + 1))
    mismatches = (
        sum(map(str.__ne__, words[a : a + size], item[b : b + size])) for a, b in starts
    )
    return any(count <= ALLOWED_SUBSTITUTIONS.get(size, -1) for count in mismatches)


def test_spaced_seeds_tolerate_more_substitutions_than_contiguous_seed():
    assert SeedFamily().tolerances == [
        ALLOWED_SUBSTITUTIONS.get(size, -1) for size in range(17)
    ]
    assert SeedFamily(("111111",)).tolerances[16] == 1


def test_detected_overlaps_match_brute_force(either_spark):
    rng = Random(1)
    items = [random_words(size, size) for size in (4, 6, 9, 13, 15, 16, 17, 25)]
    texts = []
    for doc_id in range(200):
        item = rng.choice(items)
        passage = replace_words(
            item, *rng.sample(range(len(item)), rng.randint(0, len(item) // 3))
        )
        passage = passage.split(" ", 2)[-1] if doc_id % 8 == 0 else passage
        prefix = random_words(100 + doc_id, doc_id % 4)
        suffix = random_words(-doc_id, doc_id % 3)
        texts.append(" ".join([*prefix, passage, *suffix]))
    benchmark = create_df(
        either_spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))
    )

    result = find_contamination(
        documents(either_spark, enumerate(texts)), benchmark
    ).collect()

    expected = [
        {n for n, item in enumerate(items) if overlaps(text.split(), item)}
        for text in texts
    ]
    assert [
        {overlap.item_id for overlap in row.overlaps} for row in sorted(result)
    ] == expected
    assert all(row.contaminated == bool(row.overlaps) for row in result)
    assert 50 < sum(map(bool, expected)) < 150


def test_locates_overlap_regardless_of_case_and_punctuation(spark):
    item = random_words(1, 30)
    passage = replace_words(item, 5, 11, 20).upper().replace(" ", ",\n")
    prefix = f"😀 {text_of(2, 100_000)} “"
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(None, " ".join(item))] * 2 + [(2, None), (3, "")]
    )
    docs = documents(spark, [(None, f"{prefix}{passage}” end")] * 2)

    result = find_contamination(docs, benchmark)

    assert (
        rows(result)
        == [(None, True, [(None, len(prefix), len(prefix + passage), 30, 3)])] * 2
    )


def test_drops_only_contaminated_rows(spark):
    item = random_words(1, 20)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " ".join(item[:10])),
        (4, " ".join(item[10:])),
        (2, ""),
    ]
    docs = documents(spark, [*clean_rows, (3, " ".join(item))])
    result = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    ).collect()
    assert_same_rows([row[:2] for row in result], clean_rows)
    assert_extra_columns_survive(result)


def test_handles_empty_tables(spark):
    single_row = [(1, text_of(1, 20))]
    result = find_contamination(
        documents(spark, single_row), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert rows(result) == [(1, False, [])]
    assert (
        rows(
            find_contamination(
                documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, single_row)
            )
        )
        == []
    )
