"""Main text extraction for web pages by removing each site's template boilerplate.

The subtree of every block element is hashed, and Spark counts the hashes per host and per host
section. Subtrees that recur on many pages of either are removed. Boilerplate that varies between
pages, such as ads and comments, is then separated from the article based on its markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from ripplewatch.llm.article import Article
from ripplewatch.llm.tasks import (
    apply_in_chunks,
    iter_chunks,
    staging,
    make_struct_array,
    text_or_empty,
)
from ripplewatch.operators.joins import lookup_join
from ripplewatch.sources.storage import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PATH_PATTERN = _HOST_PATTERN + r"[^/?#]*([^?#]*)"
_TEMPLATE_KEY = ("host", "section")


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a section's pages that a recurring subtree must appear on."""

    min_pages: int
    min_share: float

    def holds(self, n_pages: Column, total_pages: Column) -> Column:
        return (n_pages >= self.min_pages) & (n_pages >= self.min_share * total_pages)


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host")


def _folder() -> Column:
    """Return the ``url`` path without its last segment (the page name)."""
    segments = array_remove(
        split(regexp_extract(lower("url"), _PATH_PATTERN, 2), "/"), ""
    )
    depth = greatest(size(segments) - 1, lit(0))
    return array_join(F.slice(segments, 1, depth), "/").alias("folder")


def _explode_sections(df: DataFrame) -> DataFrame:
    """Emit one row per path prefix (``section``) of ``folder``. The empty prefix is the host."""
    depths = "sequence(0, size(array_remove(split(folder, '/'), '')))"
    sections = f"transform({depths}, depth -> substring_index(folder, '/', depth))"
    return df.selectExpr("*", f"explode({sections}) AS section")


def _fingerprint_pages(pages: pa.Array) -> pa.Array:
    story_hashes, subtree_hashes = [], []
    for article in map(Article, pages.to_pylist()):
        story_hashes.append(xxhash.xxh3_64_digest(article.story().encode()))
        subtree_hashes.append(article.subtree_hashes())
    return make_struct_array(
        story=pa.array(story_hashes, pa.binary()),
        subtrees=pa.array(subtree_hashes, pa.list_(pa.int64())),
    )


def learn_templates(
    pages: DataFrame,
    layout_threshold: RecurrenceThreshold = RecurrenceThreshold(3, 0.2),
    content_threshold: RecurrenceThreshold = RecurrenceThreshold(5, 0.5),
    min_section_pages: int = 20,
) -> DataFrame:
    """Return the ``template`` (recurring subtrees) of each ``host`` and ``section`` that has one.

    A section is a URL folder at any depth, and the empty section is the whole host. Below host
    level, a subtree must also appear on at least ``min_section_pages`` pages, because a small
    folder may hold a single multi-page article. Potential content blocks, such as paragraphs, must
    meet the stricter ``content_threshold``, because articles quote each other, especially on large
    hosts. Pages with the same article text are counted once.
    """
    fingerprint = apply_in_chunks(
        _fingerprint_pages, "story binary, subtrees array<long>", text_or_empty("html")
    )
    fingerprints = pages.where(_extract_host().isNotNull()).select(
        _extract_host(), _folder(), fingerprint.alias("outline")
    )
    with staging(pages.sparkSession) as persist:
        distinct_pages = materialize(
            _explode_sections(fingerprints)
            .groupBy(*_TEMPLATE_KEY, "outline.story")
            .agg(F.min("outline.subtrees").alias("subtrees"))
        )
        has_enough_pages = (col("section") == "") | (col("count") >= min_section_pages)
        section_sizes = (
            distinct_pages.groupBy(*_TEMPLATE_KEY).count().where(has_enough_pages)
        )
        sections = materialize(section_sizes.withColumnRenamed("count", "all_pages"))
        subtree_counts = (
            distinct_pages.select(*_TEMPLATE_KEY, explode("subtrees").alias("subtree"))
            .groupBy(*_TEMPLATE_KEY, "subtree")
            .count()
            .where(
                has_enough_pages
                & (
                    col("count")
                    >= min(layout_threshold.min_pages, content_threshold.min_pages)
                )
            )
        )
        count_cols = col("count"), col("all_pages")
        is_recurring = when(
            col("subtree") % 2 == 0, layout_threshold.holds(*count_cols)
        )
        recurring = lookup_join(
            subtree_counts, sections, _TEMPLATE_KEY, ["subtree"]
        ).where(is_recurring.otherwise(content_threshold.holds(*count_cols)))
        return persist(
            recurring.groupBy(*_TEMPLATE_KEY).agg(
                collect_list("subtree").alias("template")
            )
        )


def _merge_templates_by_folder(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge the templates of all enclosing sections into one per ``host`` and ``folder``."""
    with staging(pages.sparkSession) as persist:
        folders = _explode_sections(pages.select(_extract_host(), _folder()).distinct())
        merged_template = array_distinct(flatten(collect_list("template"))).alias(
            "template"
        )
        matched = lookup_join(folders, templates, _TEMPLATE_KEY, ["folder"])
        return persist(matched.groupBy("host", "folder").agg(merged_template))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``, separating blocks with blank lines.

    ``templates`` are learned from ``pages`` if not provided. Each input row produces one output
    row, including duplicates. Null, empty or text-free HTML produces an empty string, and no
    template is applied to a page whose ``url`` has no host. Other columns are preserved, except
    that an existing ``text`` column is overwritten. Empty input produces empty output.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, page_templates in batches:
            for row_slice, chunk in iter_chunks(htmls):
                template_hashes = page_templates[row_slice].to_numpy(
                    zero_copy_only=False
                )
                template_sets = (
                    () if hashes is None else set(hashes.tolist())
                    for hashes in template_hashes
                )
                texts = map(
                    Article.text, map(Article, chunk.to_pylist()), template_sets
                )
                yield pa.array(texts, pa.string())

    if templates is None:
        templates = learn_templates(pages)
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in pages.columns
        if name.lower() != "html"
    ]
    html = text_or_empty("html").alias("html")
    df = pages.select(
        struct(*passthrough_cols).alias("page"), _extract_host(), _folder(), html
    )
    text = arrow_udf(extract_batches, "string")("html", "template")
    templates = _merge_templates_by_folder(pages, templates)
    df = lookup_join(df, templates, ["host", "folder"], ["page.url", "html"], "left")
    return df.select(col("page").withField("text", text).alias("page")).select("page.*")
