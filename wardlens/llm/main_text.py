"""Extract article text from web pages, choosing the content container by majority vote across each host's pages."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lower,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardlens.llm.html_page import Element, Page
from wardlens.llm.rows import unwrap_rows, wrap_rows
from wardlens.llm.sparse_join import sparse_join
from wardlens.llm.tasks import map_rows, map_values
from wardlens.operators.joins import lookup_join
from wardlens.workspace import materialize

_CONTAINER_TAGS = {"body", "article", "main", "div", "td", "form"}


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Add a ``text`` column to ``pages`` holding the article from ``html``, with boilerplate removed.

    Each page uses the best-supported of its host's template paths (see ``find_template_paths``) that it contains,
    falling back to its own top-ranked container. This corrects pages whose comments outscore the article. Character
    references are decoded, whitespace within a block collapses to one space, and blocks are separated by a blank line.
    One ``<br>`` becomes a space; two end a block.

    Null HTML and boilerplate-only pages produce empty text. Pages are parsed in full regardless of length, depth or
    malformed markup. A page with no host in its ``url`` is processed independently. Ties go to the first container.
    Duplicate rows are each extracted, empty input returns no rows, and an existing ``text`` column is overwritten.
    """
    candidates = _explode_candidates(materialize(_extract_page_candidates(pages)))
    templates = materialize(_select_majority_paths(candidates, min_votes).drop("path"))
    priority = struct(
        col("votes") / col("pages"), "votes", (-col("place")).alias("order"), "key"
    )
    selected = (
        lookup_join(candidates, templates, ["host", "key"])
        .groupBy("page")
        .agg(F.max(priority).alias("winner"))
    )

    # Most pages already rank their host's template first. Only the rest need an override, which keeps the lookup small.
    overrides = materialize(
        selected.filter(col("winner.order") < 0).select("page", "winner.key")
    )
    with_overrides = sparse_join(
        wrap_rows(pages, _page_hash()), overrides, ["page"], "left"
    )

    def extract_batch(rows: list[dict]) -> list[str]:
        return [
            extract_article_text(Page(row["html"] or ""), row["key"]) for row in rows
        ]

    text = map_values(
        pages.sparkSession,
        extract_batch,
        struct(col("row.html").alias("html"), "key"),
        "string",
    )
    return unwrap_rows(with_overrides.withColumn("text", text), ["text"])


def find_template_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return each ``host`` and template ``path`` (e.g. ``body>div.page>article``) with ``votes`` and ``pages`` counts.

    A path qualifies if it ranks first on at least ``min_votes`` pages and on a majority of the pages that contain it,
    so a host with several layouts gets a path for each. Votes are aggregated before the shuffle, even for large hosts.
    """
    return _select_majority_paths(
        _explode_candidates(_extract_page_candidates(pages)), min_votes
    ).drop("key")


def candidate_containers(page: Page) -> dict[int, Element]:
    """Map each path hash to the best container at that path, in rank order with empty containers last."""
    path_hashes = {None: 0}
    retained_elements = [element for element in page.elements if not element.dropped]
    for element in retained_elements:
        path_hashes[element] = (
            xxh64_intdigest(element.traits.step.encode(), path_hashes[element.parent])
            >> 1
        )
    best_by_path = {}
    for element in [*rank_containers(page), *filter(_is_container, retained_elements)]:
        best_by_path.setdefault(path_hashes[element], element)
    return best_by_path


def rank_containers(page: Page) -> list[Element]:
    """Return the page's non-empty containers, with the most likely article first.

    The score is the number of non-link characters in a container's own blocks plus half the weight of its nested
    containers, doubled if its tag or class indicates content. Each container then resolves to its enclosing article.
    """
    weights = defaultdict(float)
    nested_chars = defaultdict(int)
    scores = {}
    for element in reversed(page.elements):
        if element.dropped or not element.prose:
            continue
        if _is_container(element):
            weight = element.prose - nested_chars[element] + weights[element] / 2
            scores[element] = weight * (2 if element.traits.content else 1)
            weights[element.parent] += weight
            nested_chars[element.parent] += element.prose
        elif element in nested_chars:
            weights[element.parent] += weights[element]
            nested_chars[element.parent] += nested_chars[element]
    roots = _find_enclosing_articles(page)
    return list(
        dict.fromkeys(
            roots[element]
            for element in sorted(reversed(scores), key=scores.get, reverse=True)
        )
    )


def extract_article_text(page: Page, path_hash: int | None = None) -> str:
    """Return the text of the candidate container at ``path_hash``, falling back to the top-ranked container."""
    containers = candidate_containers(page)
    best = containers.get(path_hash) or next(iter(containers.values()))
    if not best.prose:
        return ""

    # An article may be split across sibling containers of the same class, with ads between them.
    merge_siblings = best.tag != "article" and best.traits.content
    article_elements = {best}
    for element in page.elements:
        is_part = (
            merge_siblings
            and element.parent is best.parent
            and element.traits.step == best.traits.step
        )
        if not element.dropped and (is_part or element.parent in article_elements):
            article_elements.add(element)

    blocks = [[]]
    for run in page.runs:
        if run is None:
            blocks.append([])
        elif run[0] in article_elements:
            blocks[-1].append(run[1])
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks if block))
    )


def _extract_page_candidates(pages: DataFrame) -> DataFrame:
    """Return the ranked candidate ``keys`` and the top candidate's ``path`` for each page with a host and text."""

    def score_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, page_hash, html in rows:
            containers = candidate_containers(Page(html or ""))
            if (best := next(iter(containers.values()))).prose:
                yield host, page_hash, list(containers), _element_path(best)

    host = lower(regexp_extract("url", r"://([^/?#]*)", 1)).alias("host")
    pages_with_host = pages.select(host, _page_hash(), "html").filter(col("host") != "")
    return map_rows(
        pages_with_host,
        score_pages,
        "host string, page long, keys array<long>, path string",
    )


def _explode_candidates(page_candidates: DataFrame) -> DataFrame:
    return page_candidates.select(
        "host", "page", "path", posexplode("keys").alias("place", "key")
    )


def _select_majority_paths(candidates: DataFrame, min_votes: int) -> DataFrame:
    is_top = col("place") == 0
    vote_counts = candidates.groupBy("host", "key").agg(
        F.min(when(is_top, col("path"))).alias("path"),
        count_if(is_top).alias("votes"),
        count("*").alias("pages"),
    )
    return vote_counts.filter(
        (col("votes") >= min_votes) & (2 * col("votes") > col("pages"))
    )


def _page_hash() -> Column:
    return xxhash64("url", "html").alias("page")


def _find_enclosing_articles(page: Page) -> dict[Element, Element]:
    """Map each container to its enclosing ``<article>``, an outer container that adds only headings, or itself."""
    roots = {}
    containers = {None: None}
    articles = {None: None}
    for element in page.elements:
        outer = containers[element.parent]
        article = articles[element.parent]
        containers[element], articles[element] = outer, (
            element if element.tag == "article" else article
        )
        if not _is_container(element):
            continue
        containers[element] = roots[element] = element
        if element.tag != "article" and article is not None:
            roots[element] = article
        elif (
            element.tag != "article"
            and outer is not None
            and _adds_title(outer, element)
        ):
            roots[element] = roots[outer]
    return roots


def _adds_title(outer: Element, inner: Element) -> bool:
    return (
        0 < outer.heading - inner.heading == outer.prose - inner.prose
        and not inner.landmark
    )


def _is_container(element: Element) -> bool:
    return (
        element.tag in _CONTAINER_TAGS
        or element.tag == "section"
        and element.traits.step != "section"
    )


def _element_path(element: Element | None) -> str:
    steps = []
    while element is not None:
        steps.append(element.traits.step)
        element = element.parent
    return ">".join(reversed(steps))
