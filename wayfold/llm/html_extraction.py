"""Main-text extraction using per-host wrapper induction.

Each host's wrapper is inferred from all of its pages (see :mod:`wayfold.llm.wrappers`), and each
page is then aligned with it. Literals are template text; the article is the region whose slots
contain the most non-link text across the host. Regions marked up as menus, adverts or comments are
excluded as boilerplate. For a single-page host, markup is the only available signal.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.html_tokens import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    parse_page,
)
from wayfold.llm.textarrays import with_computed_columns
from wayfold.llm.wrappers import (
    TEXT_KEY,
    Term,
    align,
    generalise,
    remove_paths,
    get_path_hashes,
)
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import salted_join

_WRAPPER_SCHEMA = "host string, wrapper string"
_LAYOUT_SCHEMA = f"{_WRAPPER_SCHEMA}, paths array<bigint>, n_pages bigint"
# Number of salt buckets per host at each level of the tree aggregation of partial wrappers.
_MERGE_WIDTHS = (256, 1)
# Text counts as template when it is identical on at least this many pages.
_MIN_TEMPLATE_PAGES = 3
_MENU_LINK_SHARE = 0.8
_DOMINANT_SHARE = 0.6
# Varying text in the dominant container's siblings counts as article content (not a counter or
# date) if it reaches this share of the total, or is sentence-length and in <main> or under the title.
_ARTICLE_SHARE = 0.1
_SENTENCE_CHARS = 30
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


def extract_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL, or an empty string if it has none."""
    host = F.regexp_extract(url, r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(host, F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from the ``url`` and ``html`` of all pages.

    Wrappers are serialised; read them with :meth:`Term.loads`. Pages are aggregated map-side, so
    only wrappers are shuffled, regardless of host size. Terms are counted over all pages of their
    host. Only those too rare to be template, such as generated names, are dropped; extraction falls
    back to the page's own statistics for them.
    """
    host_pages = pages.select(extract_host("url").alias("host"), "html")
    layouts = host_pages.mapInArrow(_merge_pages_by_layout, _LAYOUT_SCHEMA)
    layouts = materialize(layouts.withColumn("layout", F.xxhash64("paths")), "layouts")
    wrappers = (
        layouts.join(
            _find_rare_paths(layouts).hint("merge"), ["host", "layout"], "left"
        )
        .select("host", "wrapper", "rare")
        .mapInArrow(_drop_rare_terms, _WRAPPER_SCHEMA)
    )
    for n_buckets in _MERGE_WIDTHS:
        wrappers = (
            wrappers.repartition(
                "host", F.pmod(F.xxhash64("wrapper"), F.lit(n_buckets))
            )
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(_merge_wrappers_by_host, _WRAPPER_SCHEMA)
        )
    return wrappers


def _find_rare_paths(layouts: DataFrame) -> DataFrame:
    """Return the ``rare`` paths (on too few pages to be template) per ``host`` and ``layout``."""
    # A rare path occurs on at most two pages, so min and max cover every layout that contains it.
    layout_ids = F.array_distinct(F.array(F.min("layout"), F.max("layout")))
    return (
        layouts.withColumn("path", F.explode("paths"))
        .groupBy("host", "path")
        .agg(F.sum("n_pages").alias("n_pages"), layout_ids.alias("holders"))
        .filter(F.col("n_pages") < _MIN_TEMPLATE_PAGES)
        .withColumn("layout", F.explode("holders"))
        .groupBy("host", "layout")
        .agg(F.collect_list("path").alias("rare"))
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add the ``host`` of each ``url`` and the article ``text`` extracted from the full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. ``wrappers`` defaults to those inferred from ``pages``; a page whose host
    has no wrapper is used as its own. If regions tie for the most text, the first is chosen.
    Wrappers are broadcast if their total size is within ``max_broadcast_bytes``; otherwise a salted
    join spreads skewed hosts across tasks.

    Null, empty or boilerplate-only HTML yields empty text. Pages without a host are grouped as one
    host. Duplicate rows are preserved. Input columns named ``host``, ``text`` or ``wrapper`` are
    overwritten or dropped. Empty input returns an empty DataFrame.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages), "wrappers")
    size_bytes = (
        wrappers.agg(F.sum(F.octet_length(F.concat("host", "wrapper")))).first()[0] or 0
    )
    host_pages = pages.drop("wrapper").withColumn("host", extract_host("url"))
    if size_bytes <= max_broadcast_bytes:
        joined = host_pages.join(F.broadcast(wrappers), "host", "left")
    else:
        joined = salted_join(host_pages, wrappers, "host", "left")
    return with_computed_columns(
        joined, _extract_text_batch, "text string", "html", "wrapper"
    ).drop("wrapper")


def _wrappers_to_batches(
    wrappers: Iterator[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    while chunk := [
        (host, wrapper.dumps()) for host, wrapper in islice(wrappers, 1000)
    ]:
        yield pa.record_batch(list(map(list, zip(*chunk))), names=["host", "wrapper"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _merge_pages_by_layout(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each batch, merge pages with the same host and path set into one wrapper."""
    for batch in batches:
        wrappers: dict[tuple[str, frozenset[int]], Term] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page, _ = parse_page(html.as_py() or "")
            layout = host, get_path_hashes(page)
            wrappers[layout] = (
                generalise(wrappers[layout], page) if layout in wrappers else page
            )
        rows = (
            {
                "host": host,
                "wrapper": wrapper.dumps(),
                "paths": sorted(paths),
                "n_pages": wrapper.n_pages,
            }
            for (host, paths), wrapper in wrappers.items()
        )
        while chunk := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(chunk)


def _drop_rare_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _wrappers_to_batches(
        (host, remove_paths(Term.loads(serialised), set(rare_paths or ())))
        for host, serialised, rare_paths in _iter_rows(batches)
    )


def _merge_wrappers_by_host(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _wrappers_to_batches(
        (
            host,
            reduce(generalise, (Term.loads(serialised) for _, serialised in host_rows)),
        )
        for host, host_rows in groupby(_iter_rows(batches), itemgetter(0))
    )


def _extract_text_batch(htmls: pa.Array, wrappers: pa.Array) -> list[list[str]]:
    serialised = wrappers.to_pylist()
    wrapper_cache = {key: Term.loads(key) for key in set(serialised) if key}
    pages = zip(htmls.to_pylist(), serialised)
    return [
        [extract_page_text(html or "", wrapper_cache.get(key)) for html, key in pages]
    ]


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text of a single page using its host's wrapper."""
    page, blocks = parse_page(html)
    region = _Region.matched(page, wrapper or page)
    region.drop_furniture()
    if wrapper and not region.n_varying:
        # All of the host's pages have the same text, so the wrapper cannot isolate the article.
        return extract_page_text(html)
    block_indices = (
        index for part in region.article() for index in part.content_blocks()
    )
    return " ".join(blocks[index] for index in sorted(block_indices))


class _Region:
    """A page term annotated with statistics from the aligned term in the host's wrapper.

    ``n_varying`` is the mean number of non-link characters per page in its slots.
    """

    def __init__(self, term: Term, wrapper_term: Term) -> None:
        self.tag, *self.words = term.key.split(".")
        self.blocks, self.parts = term.blocks, []
        if self.tag == TEXT_KEY:
            self.n_chars = wrapper_term.n_chars
            self.n_link_chars = wrapper_term.n_link_chars
            self.is_template = (
                wrapper_term.literal is not None
                and wrapper_term.n_pages >= _MIN_TEMPLATE_PAGES
            )
            mean_non_link_chars = (
                wrapper_term.n_chars - wrapper_term.n_link_chars
            ) / wrapper_term.n_pages
            self.n_varying = 0 if self.is_template else mean_non_link_chars

    @classmethod
    def matched(cls, page: Term, wrapper: Term) -> "_Region":
        """Align a page with a wrapper and return the root of the resulting region tree."""
        matches = [(cls(page, wrapper), page, wrapper)]
        for region, term, wrapper_term in matches:
            if term.children:
                for wrapper_child, page_child in align(
                    wrapper_term.children, term.children
                ):
                    if page_child:
                        region.parts.append(
                            cls(page_child, wrapper_child or page_child)
                        )
                        matches.append(
                            (region.parts[-1], page_child, wrapper_child or page_child)
                        )
        for region, _, _ in reversed(matches):
            region._sum_up()
        return matches[0][0]

    def _sum_up(self) -> None:
        self.has_main, self.has_title = self.tag == "main", self.tag == "h1"
        if self.tag == TEXT_KEY:
            return
        self.n_chars = self.n_link_chars = self.n_varying = 0
        self.is_template = True
        for part in self.parts:
            self.n_chars += part.n_chars
            self.n_link_chars += part.n_link_chars
            self.n_varying += part.n_varying
            self.is_template &= part.is_template
            self.has_main |= part.has_main
            self.has_title |= part.has_title

    def find(self, tag: str) -> list["_Region"]:
        """Return the outermost regions with the given tag."""
        return [
            part for part in self._walk(lambda node: node.tag != tag) if part.tag == tag
        ]

    def drop_furniture(self) -> None:
        """Remove descendants whose markup identifies them as boilerplate."""
        regions = [(self, False)]
        page_varying = self.n_varying
        for region, in_article in regions:
            in_article |= region.tag == "article"
            content_parts = [
                part
                for part in region.parts
                if not part._is_furniture(page_varying, in_article)
            ]
            regions += [(part, in_article) for part in content_parts if part.parts]
            region.parts = content_parts
        for region, _ in reversed(regions):
            region._sum_up()

    def _is_furniture(self, page_varying: float, in_article: bool) -> bool:
        if not self.words and self.tag not in BOILERPLATE_TAGS:
            return False
        markers = BOILERPLATE_WORDS.intersection(
            self.words
        ) | BOILERPLATE_TAGS.intersection([self.tag])
        if not markers or (in_article and markers == {"header"}):
            return False
        if self.tag in HEADING_TAGS:
            return "hidden" in markers
        # A container such as "has-sidebar", or a page-wide form, can contain the article itself.
        contains_article = self.has_main or (
            self.has_title and 2 * self.n_varying > page_varying
        )
        return not (self.tag in _CONTAINER_TAGS and contains_article)

    def article(self) -> list["_Region"]:
        """Return the article region, plus its title if the title is outside that region."""
        if candidates := self.find("article") or self.find("main"):
            region = max(
                candidates, key=lambda node: (bool(node.find("h1")), node.n_varying)
            )
        else:
            region = self
        region = region._narrowed()
        if region.find("h1"):
            return [region]
        return [region, *[title for title in self.find("h1") if title.n_varying][:1]]

    def _narrowed(self) -> "_Region":
        """Return the innermost container that encloses the entire article."""
        containers = [self]
        in_main_content = self.tag == "main"
        while (outer := containers[-1]).tag != "article" and (
            inner := outer._dominant_box()
        ):
            titles = (
                title
                for part in outer.parts
                if part is not inner
                for title in part.find("h1")
            )
            in_main_content |= any(title.n_varying for title in titles)
            sibling_chars = outer._n_beside(inner)
            is_lead = in_main_content and sibling_chars >= _SENTENCE_CHARS
            if is_lead or sibling_chars >= _ARTICLE_SHARE * outer.n_varying:
                break
            containers.append(inner)
        region = containers[-1]
        excluded_chars = 0
        is_fragmented = False
        for outer, inner in reversed(list(pairwise(containers))):
            sibling_chars = outer._n_beside(inner)
            excluded_chars += sibling_chars
            # Fragments that accumulate across levels indicate an article in unclosed containers.
            is_fragmented |= excluded_chars >= _ARTICLE_SHARE * outer.n_varying
            if sibling_chars and is_fragmented:
                region = outer
        return region

    def _dominant_box(self) -> "_Region | None":
        """Return the child container with most of the varying text, if any.

        Return None if it has article paragraphs as siblings.
        """
        if any(part.tag == "p" and part.n_varying for part in self.parts):
            return None
        containers = [part for part in self.parts if part.tag in _CONTAINER_TAGS]
        best = max(containers, key=lambda container: container.n_varying, default=None)
        return (
            best if best and best.n_varying > _DOMINANT_SHARE * self.n_varying else None
        )

    def _n_beside(self, child: "_Region") -> float:
        """Count the varying characters in the non-boilerplate siblings of ``child``.

        The title is excluded because it is retained even when the siblings are dropped.
        """
        siblings = (
            part
            for part in self.parts
            if part is not child and not part._is_boilerplate()
        )
        return sum(
            part.n_varying
            for sibling in siblings
            for part in sibling._walk(
                lambda node: node.tag != "h1" and not node._is_boilerplate()
            )
            if part.tag == TEXT_KEY
        )

    def _walk(self, should_descend: Callable[["_Region"], bool]) -> Iterator["_Region"]:
        """Traverse this subtree in document order, descending where ``should_descend`` is true."""
        stack = [self]
        while stack:
            yield (region := stack.pop())
            if region.parts and should_descend(region):
                stack += reversed(region.parts)

    def _is_boilerplate(self) -> bool:
        """Return whether this region is a link list or a template-only container."""
        is_container = self.tag in ("div", "section", "ul", "ol") or (
            self.tag == "p" and any(self.words)
        )
        return is_container and (
            self.is_template or self.n_link_chars > _MENU_LINK_SHARE * self.n_chars
        )

    def content_blocks(self) -> list[int]:
        """Return text block indices, excluding nested link lists and template-only containers."""
        parts = self._walk(lambda node: node is self or not node._is_boilerplate())
        return [index for part in parts for index in part.blocks]
