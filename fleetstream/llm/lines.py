"""Removal of lines that a site repeats across its pages.

Menus, notices and slogans stand on many pages of one site but say nothing about any page. A line
is dropped where the share of its site's pages that contain it exceeds a ratio. The share is
relative to the site, so a phrase that is common everywhere, yet rare on each site, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.storage import saved

#: Share of a site's pages above which a line counts as boilerplate.
BOILERPLATE_RATIO = 0.1

#: Pages that must contain a line before its share means anything.
LEAST_PAGES = 5

#: Boilerplate lines, of all sites together, up to which they are broadcast (8 bytes each).
BROADCAST_LINES = 1_000_000

_BLOCKS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|"
           "form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|"
           "title|tr|ul")


def html_lines(html: Column) -> Column:
    """The text of an HTML page, a line for each block element; scripts and styles are left out."""
    text = F.regexp_replace(html, r"(?is)<(?:(script|style)\b[^>]*+>.*?</\1\s*+>|!--.*?-->"
                                  r"|!doctype[^>]*+>)", " ")
    for space in "\t\n\r\f\v":
        text = F.replace(text, F.lit(space), F.lit(" "))
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCKS})(?:[ /][^>]*+)?>", "\n")
    text = F.regexp_replace(text, r"<[/a-zA-Z][^>]*+>", "")
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                              ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\n[\n ]++", "\n"), F.lit("\n "))


def host(url: Column) -> Column:
    """The host of a URL in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(
        url, r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/:?#]++)", 1)), F.lit(""))


def _line_key(line: Column) -> Column:
    """A number for a line without regard to the white space around it; null if it is blank."""
    bare = F.trim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def site_boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """One row per site with boilerplate: ``site`` and the keys of its ``boilerplate`` lines.

    ``pages`` has ``site`` and ``keys``. A site has at most its average number of lines divided by
    ``ratio``, so an array holds them.
    """
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (pages.select("site", F.explode(F.array_distinct("keys")).alias("key"))
              .where("key is not null").groupBy("site", "key").agg(F.count("*").alias("n"))
              .where(F.col("n") >= least_pages))
    return (counts.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("key").alias("boilerplate")))


def drop_boilerplate(df: DataFrame, site: Column, text: str = "text",
                     ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES,
                     dropped: str | None = None) -> DataFrame:
    """Remove from ``text`` the lines that stand on more than ``ratio`` of a site's rows.

    Every row stays, and so do its other columns and the order of its lines. A line counts once
    per row. Blank lines are never boilerplate; rows without a site, or with a null text, are left
    as they are. With ``dropped``, also add the number of lines removed under that name.
    """
    lines = F.split(F.col(text), "\n")
    pages = df.select(site.alias("site"), F.transform(lines, _line_key).alias("keys")).where(
        "site is not null")
    found = site_boilerplate(pages, ratio, least_pages).transform(saved)
    size = found.agg(F.coalesce(F.sum(F.size("boilerplate")), F.lit(0))).first()[0]
    if size <= BROADCAST_LINES:
        found = F.broadcast(found)
    names = {name: f"_{k}" for k, name in enumerate(df.columns)}
    joined = df.select(*(F.col(f"`{c}`").alias(a) for c, a in names.items()),
                       site.alias("site")).join(found, "site", "left")
    own_lines = F.split(F.col(names[text]), "\n")
    kept = F.filter(own_lines, lambda line: ~F.coalesce(
        F.array_contains("boilerplate", _line_key(line)), F.lit(False)))
    changed = F.when(F.col("boilerplate").isNull(), F.col(names[text])).otherwise(
        F.array_join(kept, "\n"))
    columns = [(changed if c == text else F.col(a)).alias(c) for c, a in names.items()
               if c != dropped]
    if dropped:
        columns.append(F.when(F.col("boilerplate").isNull() | F.col(names[text]).isNull(), 0)
                       .otherwise(F.size(own_lines) - F.size(kept)).cast("long").alias(dropped))
    return joined.select(*columns)


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without its site's boilerplate lines."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    return drop_boilerplate(pages, F.col("host"), dropped="n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many those were."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(documents, F.col("source"), dropped="n_dropped")
