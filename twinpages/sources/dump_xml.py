"""MediaWiki page elements: parse them, and read them from plain or bzip2 dump files.

Dump files are read with Spark's text source split at ``</page>``, so a
large file (plain, or bzip2 with one or many streams, which Hadoop splits
by block) becomes many parallel tasks. Each piece is cut back to one
``<page>`` element and parsed with ``from_xml`` against an explicit schema
in permissive mode: a malformed element becomes a corrupt record and never
hides the pages after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_OPEN = "<page>"
PAGE_CLOSE = "</page>"
# Zero-width split point in front of a <page> opening and the indentation on its line.
PAGE_START = r"(?<![ \t])(?=[ \t]*<page>)"

# Everything is read as text and cast afterwards, so a bad number is a null
# field rather than a corrupt page.
PAGE_FIELDS = "id: string, title: string, ns: string, revision: array<struct<id: string, text: string>>"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
PAGE_COLUMNS = ("id", "title", "ns", "revision", "corrupt_record")


def parse_page_elements(elements: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Append ``id, title, ns, revision, corrupt_record`` parsed from one element per row.

    ``revision`` lists ``(id, text)`` per ``<revision>`` in document order;
    an empty ``<text>`` element gives ''. A row that is not well-formed XML
    keeps only ``corrupt_record`` (the raw element). That includes a row with
    anything after the element's end: the parser stops at the end of the
    first element, so each row is parsed inside a wrapper element, which such
    a rest breaks or leaves as text.
    """
    wrapped = F.from_xml(
        F.concat(F.lit("<element>"), F.col(xml_col), F.lit("</element>")), f"page struct<{PAGE_FIELDS}>, corrupt_record string", XML_OPTIONS
    )
    parsed = wrapped["page"]
    corrupt = F.col(xml_col).isNotNull() & (
        wrapped["corrupt_record"].isNotNull() | parsed.isNull() | ~F.col(xml_col).rlike(r"</page>\s*$")
    )

    def unless_corrupt(c):
        return F.when(~corrupt, c)

    revision = F.transform(
        parsed["revision"],
        lambda r: F.struct(r["id"].try_cast("long").alias("id"), r["text"].alias("text")),
    )
    return elements.select(
        *[c for c in elements.columns],
        unless_corrupt(parsed["id"].try_cast("long")).alias("id"),
        unless_corrupt(parsed["title"]).alias("title"),
        unless_corrupt(parsed["ns"].try_cast("int")).alias("ns"),
        unless_corrupt(revision).alias("revision"),
        F.when(corrupt, F.col(xml_col)).alias("corrupt_record"),
    )


def distinct_elements(page_xml: DataFrame) -> DataFrame:
    """One row per element: rows with equal ``(shard, offset)`` are copies."""
    return page_xml.dropDuplicates(["shard", "offset"])


def scan_page_table(page_xml: DataFrame) -> DataFrame:
    """``shard, offset, id, title, ns, revision, corrupt_record`` per distinct element."""
    parsed = parse_page_elements(distinct_elements(page_xml).select("shard", "offset", "xml"))
    return parsed.select("shard", "offset", *PAGE_COLUMNS)


def corrupt_elements(page_xml: DataFrame) -> DataFrame:
    """``shard, offset, xml`` of every element that is not well-formed."""
    parsed = parse_page_elements(distinct_elements(page_xml).select("shard", "offset", "xml"))
    return parsed.where(F.col("corrupt_record").isNotNull()).select("shard", "offset", "xml")


def well_formed_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("corrupt_record").isNull())


def read_page_elements(spark: SparkSession, path: str) -> DataFrame:
    """``file, xml``: the ``<page>`` elements of dump files under ``path``.

    ``path`` may be local, ``file://`` or ``hdfs://`` and may name plain
    ``.xml`` or ``.xml.bz2`` files (the codec follows the extension). The
    header and footer of a file become no rows. A piece holding several
    ``<page>`` openings (an element cut off before its end) gives the cut-off
    part as its own malformed element.
    """
    raw = spark.read.option("lineSep", PAGE_CLOSE).text(path).select(
        F.input_file_name().alias("file"), F.split(F.col("value"), PAGE_START).alias("pieces")
    )
    pieces = raw.select(
        "file", F.posexplode("pieces").alias("pos", "piece"), F.size("pieces").alias("n")
    ).where(F.col("piece").contains(PAGE_OPEN))
    last = F.col("pos") == F.col("n") - 1
    xml = F.concat(F.col("piece"), F.when(last, F.lit(PAGE_CLOSE)).otherwise(F.lit("")))
    return pieces.select("file", xml.alias("xml"))


def read_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page rows (``id, title, ns, revision, corrupt_record``) of dump files."""
    return parse_page_elements(read_page_elements(spark, path)).select(*PAGE_COLUMNS)


def read_whole_pages(spark: SparkSession, path: str) -> DataFrame:
    """``file, xml``: each page of the dump files under ``path``, and one row with a null ``xml`` for each file.

    A page runs from ``<page>`` to before the next ``<page>`` or the end of the
    dump, so a page cut off before its end, or with something after it, is
    whole here and fails to parse by itself.
    """
    raw = spark.read.option("lineSep", PAGE_OPEN).text(path).select(F.input_file_name().alias("file"), "value")
    header = F.col("value").rlike(r"^\s*(<\?xml|<mediawiki)")
    body = F.regexp_replace("value", r"\s*(</mediawiki>\s*)?$", "")
    return raw.select("file", F.when(~header, F.concat(F.lit(PAGE_OPEN), body)).alias("xml"))
