"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003):

1. Group tokens with the same occurrence count on each page of a host into equivalence classes.
   Frequent classes that contain tags are assumed to come from the template.
2. Validate each class: its tokens must appear in a consistent order, and it must nest within a gap
   of any class it overlaps. The nested valid classes form the template, and their gaps are its slots.
3. Drop the template's static text. The article is the slot content of the template element that
   holds most of the host's remaining text, excluding anything marked up as boilerplate (menus, ads
   and so on). Pages without that element fall back to their own text distribution.

Every step is a map over pages or an aggregation by host and token, so no task holds all of a host's
pages in memory. A layout is a page's set of elements. Each layout gets only the classes that can
occur on its pages, so row size does not grow with the number of layouts per host.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import Batches, slice_batches
from tierwatch.llm.documents import unpack_rows, sanitize_text
from tierwatch.llm.markup import (
    CLOSE,
    CONTAINERS,
    HEADINGS,
    OPEN,
    TEXT,
    Block,
    Page,
    self_and_ancestors,
    token_kind,
    parse_page,
)
from tierwatch.operators.joins import SaltedFacts, skew_join
from tierwatch.sources.scratch import discard, stage

# Minimum share of a page's text for an element to count as the article container. The second
# threshold applies to `article` elements that do not contain the headline.
_MAIN_SHARE, _ARTICLE_SHARE = 0.6, 0.25

MIN_PAGES = 4

_TOKENS_TYPE = pa.list_(pa.int64())
_SKELETON_SCHEMA = (
    "host string, tokens array<long>, sizes array<long>, outer map<long, long>"
)
_LAYOUT_KEYS = ["host", "layout"]
_OCCURRENCE_SCHEMA = (
    "host string, class long, tokens array<long>, nested_after long, is_valid boolean"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Replace `html` in `(url, html, ...)` rows with the article's `text` and `n_chars`.

    The text contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. `templates` is the output of `infer_templates` and is inferred
    from `pages` by default. Extraction falls back to the page's own structure if its host has no
    template, its URL is null or has no host, or it contains only template content. Pages are parsed
    in full; null or empty HTML yields empty text. Duplicate rows get identical results, existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    skeletons = _read_skeletons(pages)
    if templates is None:
        templates = _infer_from_skeletons(skeletons)
    else:
        templates = _fit_templates(
            _layout_roles(skeletons), *_decompose_templates(templates)
        )
    layout_counts = stage(skeletons.groupBy(_LAYOUT_KEYS).count())
    discard(skeletons)

    # Re-parse each page to get its layout, which avoids shuffling all the HTML.
    @F.arrow_udf("array<long>")
    def tokenize(html: pa.Array) -> pa.Array:
        return pa.array(
            (parse_page(page).tokens for (page,) in _rows(html)), _TOKENS_TYPE
        )

    @F.arrow_udf("string")
    def extract_text(
        html: pa.Array,
        fixed_tokens: pa.Array,
        roles: pa.Array,
        shares: pa.Array,
        wrappers: pa.Array,
    ) -> pa.Array:
        texts = [
            _main_text(
                parse_page(page),
                set(fixed_tokens),
                dict(zip(roles, shares)),
                set(wrappers),
            )
            for page, fixed_tokens, roles, shares, wrappers in _rows(
                html, fixed_tokens, roles, shares, wrappers
            )
        ]
        return pa.array(texts, pa.string())

    passthrough_cols = F.expr("struct(* EXCEPT (html))").alias("row")
    df = pages.select(passthrough_cols, _host(), sanitize_text("html").alias("html"))
    df = df.withColumn("tokens", tokenize("html")).withColumn(
        "layout", F.xxhash64(_roles())
    )
    df = SaltedFacts(df, _LAYOUT_KEYS, layout_counts).join(
        templates.drop("classes"), "left"
    )
    template_cols = (
        F.coalesce(name, F.array())
        for name in ("fixed_text", "roles", "shares", "wrappers")
    )
    df = df.select("row", extract_text("html", *template_cols).alias("text"))
    return unpack_rows(df, text=F.col("text"), n_chars=F.length("text").cast("long"))


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer templates from all of a host's pages, with one row per `host` and `layout` that has one.

    A class is frequent if it occurs on at least `min_pages` distinct pages, regardless of host size.
    `classes` lists each valid class with its ordered `tokens` and `nested_after`, the preceding token
    of the enclosing class. `fixed_text` holds the template's text tokens, `roles` its elements,
    and `shares` the mean share of a page's non-template text in each element's slots.
    `wrappers` are elements that, on most of their pages, only wrap the article container.
    """
    skeletons = _read_skeletons(pages)
    templates = _infer_from_skeletons(skeletons, min_pages)
    discard(skeletons)
    return templates


def _read_skeletons(pages: DataFrame) -> DataFrame:
    html_df = pages.select(_host(), sanitize_text("html").alias("text"))
    skeletons = html_df.filter(F.col("host") != "").mapInArrow(
        _extract_skeletons, _SKELETON_SCHEMA
    )
    return stage(skeletons.withColumn("layout", F.xxhash64(_roles())))


def _infer_from_skeletons(
    skeletons: DataFrame, min_pages: int = MIN_PAGES
) -> DataFrame:
    skeletons = stage(skeletons.dropDuplicates(["host", "tokens", "sizes"]))
    salted_skeletons = SaltedFacts(skeletons, _LAYOUT_KEYS)
    roles = stage(_layout_roles(skeletons))

    frequent_classes = stage(_frequent_classes(skeletons, min_pages))
    candidates = stage(_classes_by_layout(roles, frequent_classes, F.col("tokens")))
    occurrences = salted_skeletons.join(candidates).mapInArrow(
        _find_class_occurrences, _OCCURRENCE_SCHEMA
    )
    valid_classes = stage(
        occurrences.distinct()
        .groupBy("host", "class")
        .agg(
            F.min("tokens").alias("tokens"),
            F.min("nested_after").alias("nested_after"),
            (F.bool_and("is_valid") & (F.min("tokens") == F.max("tokens"))).alias(
                "is_valid"
            ),
        )
        .filter("is_valid")
    )

    layout_tokens = stage(_classes_by_layout(roles, valid_classes, F.col("tokens")))
    slots = stage(
        salted_skeletons.join(
            layout_tokens.select(*_LAYOUT_KEYS, F.flatten("classes").alias("template"))
        )
        .mapInArrow(
            _slot_shares, "host string, role long, outer long, share double, pages long"
        )
        .groupBy("host", "role")
        .agg(
            F.round(F.sum("share") / F.sum("pages"), 6).alias("share"),
            F.sum("pages").alias("pages"),
            F.min("outer").alias("outer"),
        )
    )
    main_containers = slots.filter(F.col("share") >= _MAIN_SHARE).select(
        "host", "outer", "pages"
    )
    wrapper_counts = (
        main_containers.groupBy("host", "outer")
        .sum("pages")
        .toDF("host", "role", "wrapping")
    )
    flagged_slots = slots.join(wrapper_counts, ["host", "role"], "left")
    flagged_slots = flagged_slots.withColumn(
        "is_wrapper", 2 * F.col("wrapping") > F.col("pages")
    )
    templates = _fit_templates(roles, valid_classes, flagged_slots)
    discard(
        skeletons,
        roles,
        frequent_classes,
        candidates,
        valid_classes,
        layout_tokens,
        slots,
    )
    return templates


def _fit_templates(roles: DataFrame, classes: DataFrame, slots: DataFrame) -> DataFrame:
    """Build a template for each layout in `roles` from its host's classes and slots."""
    wrapper_role = F.when(F.col("is_wrapper"), F.col("role"))
    slots = (
        skew_join(roles, slots, ["host", "role"])
        .groupBy(_LAYOUT_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("role", "share"))).alias("slots"),
            F.sort_array(F.collect_list(wrapper_role)).alias("wrappers"),
        )
        .selectExpr(
            *_LAYOUT_KEYS, "slots.role AS roles", "slots.share AS shares", "wrappers"
        )
    )
    classes = _classes_by_layout(roles, classes, F.struct("tokens", "nested_after"))
    fixed_text = F.filter(F.flatten("classes.tokens"), lambda token: token % 4 == TEXT)
    return stage(
        classes.withColumn("fixed_text", fixed_text).join(slots, _LAYOUT_KEYS, "left")
    )


def _decompose_templates(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split templates into per-host classes and slots so they can be applied to unseen layouts."""
    slots = templates.select(
        "host", "wrappers", F.inline(F.arrays_zip("roles", "shares"))
    )
    slots = slots.selectExpr(
        "host",
        "roles AS role",
        "shares AS share",
        "array_contains(wrappers, roles) AS is_wrapper",
    )
    return templates.select("host", F.inline("classes")).distinct(), slots.distinct()


def _classes_by_layout(
    roles: DataFrame, classes: DataFrame, class_expr: Column
) -> DataFrame:
    """Collect `class_expr` per layout. A class's tokens co-occur, so one role suffices as join key."""
    matched = skew_join(
        roles, classes.withColumn("role", F.array_min(_roles())), ["host", "role"]
    )
    return matched.groupBy(_LAYOUT_KEYS).agg(
        F.sort_array(F.collect_list(class_expr)).alias("classes")
    )


def _layout_roles(skeletons: DataFrame) -> DataFrame:
    return skeletons.select(*_LAYOUT_KEYS, F.explode(_roles()).alias("role")).distinct()


def _roles() -> Column:
    return F.sort_array(
        F.array_distinct(F.filter("tokens", lambda token: token % 4 == OPEN))
    )


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def _frequent_classes(skeletons: DataFrame, min_pages: int) -> DataFrame:
    """Return one row per class: a host's frequent `tokens` that share an occurrence vector."""
    counts = skeletons.select(
        "host", "tokens", F.xxhash64("tokens", "sizes").alias("page")
    )
    counts = counts.mapInArrow(
        _token_counts, "host string, page long, counts map<long, long>"
    )
    # Vectors grow with the host's page count, so represent each by an order-independent hash.
    vectors = (
        counts.select("host", "page", F.explode("counts").alias("token", "times"))
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        )
        .filter(F.col("pages") >= min_pages)
    )
    return (
        vectors.groupBy("host", "vector", "pages")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .filter(F.exists("tokens", lambda token: token % 4 == OPEN))
        .select("host", "tokens")
    )


def _rows(*columns: pa.Array) -> Iterator[tuple]:
    """Lazily convert Arrow columns to row tuples of Python values."""
    return (tuple(value.as_py() for value in row) for row in zip(*columns, strict=True))


def _to_record_batch(rows: Iterable[tuple], **types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(types)))


def _content_size(block: Block) -> int:
    """Return the block's text length, or 0 for links and boilerplate."""
    return 0 if block.is_link or block.element.is_furniture else len(block.text)


def _outer_containers(page: Page) -> list[tuple[int, int]]:
    """Return `(role, enclosing container role)` for each candidate article container."""
    nearest, enclosing = {OPEN: OPEN}, {}
    for element in page.elements[1:]:
        nearest[element.role] = nearest[element.parent.role]
        if element.tag in CONTAINERS and not element.is_furniture:
            enclosing[element.role], nearest[element.role] = (
                nearest[element.role],
                element.role,
            )
    return list(enclosing.items())


def _extract_skeletons(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        rows = []
        for host, html in _rows(batch["host"], batch["text"]):
            page = parse_page(html)
            sizes = list(map(_content_size, page.blocks))
            rows.append((host, page.tokens, sizes, _outer_containers(page)))
        types = {"host": pa.string(), "tokens": _TOKENS_TYPE, "sizes": _TOKENS_TYPE}
        yield _to_record_batch(rows, **types, outer=pa.map_(pa.int64(), pa.int64()))


def _token_counts(batches: Batches) -> Batches:
    for batch in batches:
        counts = [
            list(Counter(tokens).items()) for tokens in _iter_lists(batch["tokens"])
        ]
        counts = pa.array(counts, pa.map_(pa.int64(), pa.int64()))
        yield batch.select(["host", "page"]).append_column("counts", counts)


def _iter_lists(column: pa.Array) -> Iterator[list[int]]:
    return (list_scalar.values.to_numpy().tolist() for list_scalar in column)


def _iter_layout_keys(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    return zip(batch["host"].to_pylist(), batch["layout"].to_pylist(), strict=True)


def _values_by_layout(batch: pa.RecordBatch, column: str) -> dict:
    """Read `column` once per `(host, layout)` key. Its value must be constant within each key."""
    row_index_by_key = {key: i for i, key in enumerate(_iter_layout_keys(batch))}
    return {key: batch[column][i].as_py() for key, i in row_index_by_key.items()}


def _find_class_occurrences(batches: Batches) -> Batches:
    for batch in batches:
        class_lookups = {
            key: {token: tokens[0] for tokens in classes for token in tokens}
            for key, classes in _values_by_layout(batch, "classes").items()
        }
        rows = {
            (host, *occurrence)
            for (host, layout), tokens in zip(
                _iter_layout_keys(batch), _iter_lists(batch["tokens"]), strict=True
            )
            for occurrence in nest_classes(tokens, class_lookups[host, layout])
        }
        types = {"host": pa.string(), "class": pa.int64(), "tokens": _TOKENS_TYPE}
        yield _to_record_batch(
            rows, **types, nested_after=pa.int64(), is_valid=pa.bool_()
        )


def nest_classes(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield `(class ID, token order, enclosing token, is_valid)` for each class on a page.

    A class is invalid if its token order changes between repetitions, or if it starts within a gap
    of another class and does not end in the same gap.
    """
    class_tokens = [token for token in tokens if token in class_by_token]
    sequences = defaultdict(list)
    for token in class_tokens:
        sequences[class_by_token[token]].append(token)
    orders = {
        class_id: tuple(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    invalid_ids = {
        class_id
        for class_id, order in orders.items()
        if tuple(sequences[class_id])
        != order * (len(sequences[class_id]) // len(order))
    }
    gap_stack, nested_after = [], {}
    for token in class_tokens:
        class_id = class_by_token[token]
        if class_id in invalid_ids:
            continue
        if token == orders[class_id][0]:
            nested_after.setdefault(class_id, gap_stack[-1] if gap_stack else None)
        else:
            while (unclosed_id := class_by_token[gap_stack.pop()]) != class_id:
                invalid_ids.add(unclosed_id)
        if token != orders[class_id][-1]:
            gap_stack.append(token)
    for class_id, order in orders.items():
        yield class_id, order, nested_after.get(class_id), class_id not in invalid_ids


def _slot_shares(batches: Batches) -> Batches:
    for batch in batches:
        templates = {
            key: set(tokens)
            for key, tokens in _values_by_layout(batch, "template").items()
        }
        share_sums, page_counts = Counter(), Counter()
        enclosing_maps = map(dict, batch["outer"].to_pylist())
        columns = (
            _iter_layout_keys(batch),
            _iter_lists(batch["tokens"]),
            _iter_lists(batch["sizes"]),
            enclosing_maps,
        )
        for (host, layout), tokens, sizes, enclosing in zip(*columns, strict=True):
            for role, share in _text_shares(
                tokens, sizes, templates[host, layout]
            ).items():
                if role in templates[host, layout]:
                    share_sums[host, role, enclosing.get(role)] += share
                    page_counts[host, role, enclosing.get(role)] += 1
        rows = ((*key, share_sums[key], count) for key, count in page_counts.items())
        types = {"host": pa.string(), "role": pa.int64(), "outer": pa.int64()}
        yield _to_record_batch(rows, **types, share=pa.float64(), pages=pa.int64())


def _text_shares(
    tokens: Sequence[int], sizes: Iterable[int], fixed_tokens: Set[int]
) -> dict[int, float]:
    """Return the share of a page's non-template text inside the elements of each role."""
    sizes, total, start_offsets, size_by_role = iter(sizes), 0, [], Counter()
    for token in tokens:
        if token_kind(token) == OPEN:
            start_offsets.append(total)
        elif token_kind(token) == CLOSE:
            size_by_role[token - CLOSE] += total - start_offsets.pop()
        else:
            total += next(sizes) * (token not in fixed_tokens)
    return {role: size / total for role, size in size_by_role.items()} if total else {}


def _main_text(
    page: Page,
    fixed_tokens: Set[int],
    host_shares: Mapping[int, float],
    wrappers: Set[int],
) -> str:
    page_shares = _text_shares(
        page.tokens, map(_content_size, page.blocks), fixed_tokens
    )
    if fixed_tokens and not page_shares and not host_shares:
        return _main_text(page, set(), {}, set())
    blocks = [
        b
        for b in page.blocks
        if not (b.element.is_furniture or b.token in fixed_tokens)
    ]
    main_role, is_article_tag = _main_role(
        page, blocks, page_shares, host_shares, wrappers
    )
    subtree_roles = {main_role}
    for element in page.elements[1:]:
        if element.parent.role in subtree_roles:
            subtree_roles.add(element.role)

    def is_article_block(block: Block) -> bool:
        is_prose = (
            is_article_tag or block.element.tag == "p" or block.element.tag in HEADINGS
        )
        return block.element.role in subtree_roles and (is_prose or not block.is_link)

    article = list(filter(is_article_block, blocks))
    if article and not any(block.element.tag == "h1" for block in article):
        preceding_blocks = blocks[
            : next(i for i, block in enumerate(blocks) if block is article[0])
        ]
        article[:0] = [
            block for block in preceding_blocks if block.element.tag == "h1"
        ][-1:]
    return "\n".join(block.text for block in article)


def _main_role(
    page: Page,
    blocks: Sequence[Block],
    page_shares: Mapping[int, float],
    host_shares: Mapping[int, float],
    wrappers: Set[int],
) -> tuple[int, bool]:
    """Return the role of the article container and whether it is an `article` element."""
    shares = {**page_shares, **host_shares}
    headline = next(
        (block.element for block in blocks if block.element.tag == "h1"), None
    )
    headline_path = {element.role for element in self_and_ancestors(headline)}
    containers = [
        elem
        for elem in page.elements
        if elem.tag in CONTAINERS and not elem.is_furniture
    ]
    article_roles = [
        elem.role
        for elem in containers
        if elem.tag == "article"
        and (elem.role in headline_path or shares.get(elem.role, 0) >= _ARTICLE_SHARE)
    ]
    if article_roles:
        return (
            max(
                article_roles,
                key=lambda role: (role in headline_path, shares.get(role, 0)),
            ),
            True,
        )
    # Everything in the template's container is content. Pages without it fall back to page shares.
    candidates = [
        elem.role for elem in containers if host_shares.get(elem.role, 0) >= _MAIN_SHARE
    ]
    if not candidates or candidates[-1] in wrappers:
        candidates += [
            elem.role
            for elem in containers
            if page_shares.get(elem.role, 0) >= _MAIN_SHARE
        ]
    return candidates[-1] if candidates else OPEN, False
