"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Nonsense placeholders for toxic words.
INSULTS = ("grobnak", "snurfle", "plonkix")

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "id",
    "result",
    "rank",
    "shard",
    "lines",
    "count",
    "a.b",
)


def random_words(seed, count):
    """Generate `count` random words from the given seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((2, 3)))) for _ in range(count)
    ]


def text_of(seed, count):
    return " ".join(random_words(seed, count))


def replace_words(words, *positions):
    """Join the words into a string, substituting a placeholder at each given position."""
    return " ".join(
        f"x{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def insulting(seed, count):
    """Generate a random text containing three words from `INSULTS`."""
    words = random_words(seed, count)
    rng = Random(seed)
    for pos in rng.sample(range(count), 3):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def documents(spark, pairs):
    """Create a `(doc_id, text)` DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(create_df(spark, "doc_id long, text string", pairs))


def with_clashing_columns(df):
    return df.coalesce(2).select(
        "*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES)
    )


def assert_extra_columns_survive(rows):
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
