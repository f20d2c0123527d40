"""Main-text extraction from HTML pages by per-host template inference (Arasu and Garcia-Molina, 2003).

A page is tokenized into block elements and text runs, each identified by a role derived from its DOM path. Tokens
generated by the same template fragment occur equally often on every page of the host: they share an occurrence
vector and form an equivalence class. Frequent classes nest to form the template, and the remaining gaps are its slots.

The template identifies fixed text, repeated containers such as comment lists, and the slot that holds most of the
variable text. That slot is treated as the article. Elements marked up as menus, ads or similar boilerplate are always
excluded, since their text can also vary between pages.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    col,
    dense_rank,
    expr,
    xxhash64,
)
from xxhash import xxh32_intdigest

from trendmart.llm.batches import BatchIterator, iter_chunks
from trendmart.llm.html_blocks import CONTAINER_TAGS, Element, TextRun, parse_page
from trendmart.llm.tables import pack_row, unpack_row
from trendmart.llm.url_filter import url_host
from trendmart.operators.joins import lookup_join
from trendmart.sources.scratch import materialize

# Minimum share of its parent's variable text that a container must hold to be on the path to the article.
_MAIN_TEXT_SHARE = 0.6

# Weight multiplier applied once for text marked up as main content, and again for text marked up as an article.
_MARKUP_WEIGHT = 10

_ROOT_ROLE = 0
_TOKEN_SCHEMA = "host string, page bigint, role bigint, parent bigint, tag string, count bigint, place bigint, mass bigint"
_TEMPLATE_SCHEMA = "host string, main array<bigint>, fixed array<array<bigint>>"


class Token(NamedTuple):
    """Statistics for a role on one page, or summed over a host's pages. Text runs have no ``tag``.

    ``place`` is the position of its first occurrence, and ``mass`` is the weighted length of its candidate article text.
    """

    role: int
    parent: int | None
    tag: str | None
    count: int
    place: int
    mass: int


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_share: float = 0.05
) -> DataFrame:
    """Infer a template for each ``host`` with enough pages, using the ``url`` and ``html`` of all its pages.

    ``main`` is the role path to the article slot, and ``fixed`` lists the ordered roles of each class of fixed text.
    A class must occur on at least ``min_share`` of the host's pages and on ``min_pages`` pages with distinct text, so
    duplicate pages do not count as evidence. ``min_share`` also bounds the template size regardless of the page count.
    """
    host_html = pages.select(url_host(col("url")).alias("host"), "html").filter(
        col("host") != ""
    )
    tokens = host_html.mapInArrow(_extract_page_tokens, _TOKEN_SCHEMA)
    # An occurrence vector has one entry per page of the host, so fingerprint it as the sum of its hashed entries.
    vector_hash = F.sum(xxhash64("page", "count").cast("decimal(20)")).alias("vector")
    distinct_pages = bit_count(bit_or(expr("shiftleft(1L, int(page % 64))"))).alias(
        "variety"
    )
    totals = (F.sum(name).alias(name) for name in ("count", "place", "mass"))
    roles = tokens.groupBy("host", "role", "parent", "tag").agg(
        F.count("*").alias("pages"), vector_hash, distinct_pages, *totals
    )
    roles = materialize(roles.filter(col("variety") >= min_pages))

    hosts = materialize(
        roles.filter(col("role") == _ROOT_ROLE).select(
            "host", col("pages").alias("host_pages")
        )
    )
    frequent_roles = lookup_join(roles, hosts, "host").filter(
        col("pages") >= min_share * col("host_pages")
    )
    classes = frequent_roles.withColumn(
        "class_no", dense_rank().over(Window.partitionBy("host").orderBy("vector"))
    )
    return (
        classes.drop("vector")
        .groupBy("host")
        .applyInArrow(_build_host_template, _TEMPLATE_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column of article blocks joined by single spaces to rows with ``url`` and ``html``.

    ``templates`` are inferred from ``pages`` if not provided. A page that has no host or does not match its host's
    template is processed on its own: no text is treated as fixed, and the same heuristic finds its main slot.

    A null or empty page yields empty text. Duplicate rows are preserved, and an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(
        html: pa.Array, main_paths: pa.Array, fixed_classes: pa.Array
    ) -> pa.Array:
        pages = zip(html, main_paths.to_pylist(), fixed_classes.to_pylist())
        return pa.array(
            (
                extract_page_text(page.as_py() or "", *template)
                for page, *template in pages
            ),
            pa.string(),
        )

    templates = materialize(infer_templates(pages) if templates is None else templates)
    rows = lookup_join(
        pack_row(pages, host=url_host(col("url"))), templates, "host", how="left"
    )
    return unpack_row(
        rows, text=extract_text_udf(col("row.html").cast("string"), "main", "fixed")
    )


def extract_page_text(
    html: str,
    main_path: list[int] | None = None,
    fixed_classes: list[list[int]] | None = None,
) -> str:
    """Return the text in the template slot at ``main_path``, excluding the fixed text in ``fixed_classes``."""
    page = parse_page(html)
    tokens = _summarize_page(page)
    if not main_path or main_path[-1] not in tokens:
        main_path = _find_main_path(tokens, dict.fromkeys(tokens, 1))
    fixed_roles = {
        role
        for roles in fixed_classes or ()
        if _matches_template_order(roles, tokens)
        for role in roles
    }

    main_elements = set()
    for element in (token for token in page if isinstance(token, Element)):
        if element.role == main_path[-1] or element.parent in main_elements:
            main_elements.add(element)
    runs = [
        run
        for run in page
        if isinstance(run, TextRun)
        and not run.parent.furniture
        and run.role not in fixed_roles
    ]
    if not any(run.parent.tag == "h1" and run.parent in main_elements for run in runs):
        # Many layouts place the headline next to the body container rather than inside it.
        main_elements.update(
            run.parent
            for run in runs
            if run.parent.tag == "h1" and run.parent.parent.role in main_path
        )
    return " ".join(run.text for run in runs if run.parent in main_elements)


def _summarize_page(page: list[Element | TextRun]) -> dict[int, Token]:
    """Aggregate the tokens of a page by role."""
    roles = [token.role for token in page]
    text_weights = Counter()
    for role, token in zip(roles, page):
        if isinstance(token, TextRun) and not token.parent.furniture:
            multiplier = _MARKUP_WEIGHT ** (
                token.parent.in_main + token.parent.in_article
            )
            text_weights[role] += multiplier * (len(token.text) - token.link_chars)
    counts, tokens = Counter(roles), {}
    first_index = {role: index for index, role in reversed(list(enumerate(roles)))}
    for role in reversed(counts):
        token = page[first_index[role]]
        parent = token.parent and token.parent.role
        text_weights[parent] += text_weights[role]
        tokens[role] = Token(
            role,
            parent,
            getattr(token, "tag", None),
            counts[role],
            first_index[role],
            text_weights[role],
        )
    return tokens


def _extract_page_tokens(batches: BatchIterator) -> BatchIterator:
    for chunk in iter_chunks(batches, "html"):
        records = []
        for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
            tokens = _summarize_page(parse_page(html or "")).values()
            # Pages that differ only in boilerplate elements get the same hash.
            page_hash = xxh32_intdigest(
                str([token.role for token in tokens if token.mass])
            )
            records += [(host, page_hash, *token) for token in tokens]
        types = [
            pa.string() if name in ("host", "tag") else pa.int64()
            for name in ("host", "page", *Token._fields)
        ]
        yield pa.record_batch(
            [*map(pa.array, zip(*records), types)], ["host", "page", *Token._fields]
        )


def _build_host_template(rows: pa.Table) -> pa.Table:
    """Build one host's template from its frequent tokens and their equivalence classes."""
    tokens = {
        values[0]: Token(*values)
        for values in zip(*rows.select(Token._fields).to_pydict().values())
    }
    page_counts, class_by_role = (
        dict(zip(tokens, rows[name].to_pylist())) for name in ("pages", "class_no")
    )
    fixed_roles_by_class = defaultdict(list)
    for run in sorted(
        (token for token in tokens.values() if token.tag is None),
        key=lambda token: token.place,
    ):
        ancestors = list(_iter_ancestor_roles(run.parent, tokens))
        # Text is fixed only if an ancestor element is in the same class. Otherwise it is just frequent content.
        if any(class_by_role[role] == class_by_role[run.role] for role in ancestors):
            fixed_roles_by_class[class_by_role[run.role]].append(run.role)
            tokens |= {
                role: tokens[role]._replace(mass=tokens[role].mass - run.mass)
                for role in ancestors
            }
    fixed_classes = pa.array(
        [list(fixed_roles_by_class.values())], pa.list_(pa.list_(pa.int64()))
    )
    return pa.table(
        {
            "host": rows["host"][:1],
            "main": [_find_main_path(tokens, page_counts)],
            "fixed": fixed_classes,
        }
    )


def _find_main_path(tokens: dict[int, Token], page_counts: dict[int, int]) -> list[int]:
    """Return the role path from the root, descending into the container with most of the variable text at each level.

    The descent stops at an article, when no container holds most of the text, or at a container with its own
    paragraphs. A table with sibling text runs is treated as content, not as a layout container to descend into.
    """
    children = defaultdict(list)
    for token in tokens.values():
        children[token.parent].append(token)

    # Ignore records (repeated multi-part containers such as comments and teasers) unless there is no other text.
    weights = {role: token.mass for role, token in tokens.items()}
    for token in tokens.values():
        child_kinds = {child.tag and child.role for child in children[token.role]}
        if (
            token.tag in ("article", "div", "li")
            and token.count > page_counts[token.role]
            and len(child_kinds) > 1
        ):
            record_weight = min(
                weights[role] for role in _iter_ancestor_roles(token.role, tokens)
            )
            weights.update(
                {
                    role: weights[role] - record_weight
                    for role in _iter_ancestor_roles(token.role, tokens)
                }
            )
    if not weights[_ROOT_ROLE]:
        weights = {role: token.mass for role, token in tokens.items()}

    path = [_ROOT_ROLE]
    while tokens[path[-1]].tag != "article":
        candidates = [token for token in children[path[-1]] if weights[token.role]]
        container = next(
            (
                token
                for token in candidates
                if weights[token.role] >= _MAIN_TEXT_SHARE * weights[path[-1]]
            ),
            None,
        )
        if (
            container is None
            or container.tag not in CONTAINER_TAGS
            or container.count > page_counts[container.role]
        ):
            break
        if container.tag == "table" and any(token.tag is None for token in candidates):
            break
        has_paragraphs = len(path) > 1 and any(token.tag == "p" for token in candidates)
        if has_paragraphs and container.tag not in ("article", "main"):
            break
        path.append(container.role)
    return path


def _iter_ancestor_roles(role: int, tokens: dict[int, Token]) -> Iterator[int]:
    """Yield ``role`` followed by the roles of its ancestors."""
    while role in tokens:
        yield role
        role = tokens[role].parent


def _matches_template_order(roles: list[int], tokens: dict[int, Token]) -> bool:
    """Check that a class's tokens appear on the page in template order. If not, the class does not apply to the page."""
    positions = [tokens[role].place for role in roles if role in tokens]
    return all(earlier < later for earlier, later in pairwise(positions))
