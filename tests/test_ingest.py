import bz2
import os

import pytest
from pyspark.sql import functions as F

from twinpages.operators.articles import (
    ingest_filter_report,
    pages_to_articles,
    revision_text,
    sample_articles,
)
from twinpages.sources.dump_xml import read_dump_pages, read_page_elements

# A made-up dump: page 8 is malformed on purpose, page 4 is a redirect,
# 5 and 6 are too short, 3 is a talk page and 9 has no ASCII word.
DUMP = """<mediawiki>
<siteinfo><sitename>Fixture</sitename></siteinfo>
<page><title>Base</title><ns>0</ns><id>1</id><revision><id>11</id><text bytes="62" xml:space="preserve">alpha bravo charlie delta echo foxtrot golf hotel india juliet</text></revision></page>
<page><title>Near &amp; "close", too</title><ns>0</ns><id>2</id><revision><id>21</id><text>alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo</text></revision></page>
<page><title>Talk:Base</title><ns>1</ns><id>3</id><revision><id>31</id><text>alpha bravo charlie delta echo foxtrot golf hotel india juliet</text></revision></page>
<page><title>Alias</title><ns>0</ns><id>4</id><redirect title="Base" /><revision><id>41</id><text bytes="68" xml:space="preserve">  #redirect [[A target title long enough to pass the length filter]]</text></revision></page>
<page><title>Stub</title><ns>0</ns><id>5</id><revision><id>51</id><text>too short</text></revision></page>
<page><title>Blank</title><ns>0</ns><id>6</id><revision><id>61</id><text bytes="0" /></revision></page>
<page><title>History</title><ns>0</ns><id>7</id><revision><id>71</id><text>JULIET, India, hotel, golf, foxtrot, echo, delta, charlie, bravo, a alpha!</text></revision><revision><id>72</id><text>a later revision that has nothing in common with the first one</text></revision></page>
<page><title>Broken</title><ns>0</ns><id>8</id><revision><id>81</id><text>mismatched tag</txt></revision></page>
<page><title>Cyrillic</title><ns>0</ns><id>9</id><revision><id>91</id><text>один два три четыре пять шесть семь восемь девять десять</text></revision></page>
</mediawiki>
"""


def write_variants(folder):
    plain = os.path.join(folder, "plain")
    packed = os.path.join(folder, "packed")
    multi = os.path.join(folder, "multi")
    for d in (plain, packed, multi):
        os.makedirs(d)
    with open(os.path.join(plain, "dump.xml"), "w") as fh:
        fh.write(DUMP)
    with open(os.path.join(packed, "dump.xml.bz2"), "wb") as fh:
        fh.write(bz2.compress(DUMP.encode()))
    half = DUMP.index("<page><title>Stub")
    with open(os.path.join(multi, "dump.xml.bz2"), "wb") as fh:
        fh.write(bz2.compress(DUMP[:half].encode()) + bz2.compress(DUMP[half:].encode()))
    return plain, packed, multi


def test_scan_plain_bz2_and_multistream(spark, tmp_folder):
    for path in write_variants(tmp_folder):
        pages = read_dump_pages(spark, path)
        rows = pages.collect()
        assert len(rows) == 9
        assert sum(r["corrupt_record"] is not None for r in rows) == 1
        good = {r["id"]: r for r in rows if r["corrupt_record"] is None}
        assert good[2]["title"] == 'Near & "close", too'
        assert good[6]["revision"][0]["text"] == ""
        assert [r["id"] for r in good[7]["revision"]] == [71, 72]
        articles = sorted(r["page_id"] for r in pages_to_articles(pages).collect())
        assert articles == [1, 2, 7, 9]
        kept = sorted(r["page_id"] for r in pages_to_articles(pages, drop_redirects=False).collect())
        assert kept == [1, 2, 4, 7, 9]


def test_cut_off_element_does_not_hide_the_next(spark, tmp_folder):
    text = DUMP.replace("too short</text></revision></page>", "too short")
    path = os.path.join(tmp_folder, "cut.xml")
    with open(path, "w") as fh:
        fh.write(text)
    rows = read_dump_pages(spark, path).collect()
    assert {r["id"] for r in rows if r["corrupt_record"] is None} == {1, 2, 3, 4, 6, 7, 9}


def test_large_file_is_split_into_many_tasks(spark, tmp_folder):
    body = "".join(
        f"<page><title>P{i}</title><ns>0</ns><id>{i}</id><revision><id>{i}</id><text>{'word ' * 40}{i}</text></revision></page>\n"
        for i in range(3000)
    )
    path = os.path.join(tmp_folder, "big.xml")
    with open(path, "w") as fh:
        fh.write(f"<mediawiki>\n{body}</mediawiki>\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        elements = read_page_elements(spark, path)
        assert elements.rdd.getNumPartitions() > 4
        pages = read_dump_pages(spark, path)
        assert pages.where(F.col("corrupt_record").isNull()).select("id").distinct().count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_revision_shapes(spark):
    as_struct = spark.createDataFrame([(1, "t", 0, ("x" * 60,))], "id long, title string, ns int, revision struct<text:string>")
    assert pages_to_articles(as_struct).count() == 1
    with_value = spark.createDataFrame(
        [(1, "t", 0, [(("y" * 60, 60),)])],
        "id long, title string, ns int, revision array<struct<text:struct<_VALUE:string,_bytes:long>>>",
    )
    assert pages_to_articles(with_value).first()["text"] == "y" * 60
    with pytest.raises(ValueError, match="revision"):
        pages_to_articles(spark.createDataFrame([(1, "t", 0)], "id long, title string, ns int"))
    with pytest.raises(ValueError, match="struct or a list"):
        revision_text(spark.createDataFrame([(1, "t", 0, "x")], "id long, title string, ns int, revision string"))


def test_filter_rules_on_edges(spark):
    rows = [
        (1, "a", 0, [(1, " " * 5 + "x" * 49 + " " * 5)]),
        (2, "b", 0, [(2, "x" * 50)]),
        (3, "c", 0, [(3, "\t#REDIRECT " + "x" * 50)]),
        (4, "d", 0, [(4, "  #ReDiReCt " + "x" * 50)]),
        (5, "e", None, [(5, "x" * 60)]),
        (6, "f", 0, []),
        (7, "g", 0, None),
        (8, "h", 0, [(8, None)]),
    ]
    pages = spark.createDataFrame(rows, "id long, title string, ns int, revision array<struct<id:long,text:string>>")
    assert sorted(r["page_id"] for r in pages_to_articles(pages).collect()) == [2, 3]
    report = {r["reason"]: r["pages"] for r in ingest_filter_report(pages).collect()}
    assert report == {"namespace": 1, "no_text": 3, "too_short": 1, "redirect": 1, "kept": 2}


def test_sampling_is_seeded_nested_and_bounded(spark):
    articles = spark.range(20000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("t"), F.col("id")).alias("title"), F.lit("text").alias("text")
    )
    small = sample_articles(articles, 0.05)
    large = sample_articles(articles, 0.2)
    n = small.count()
    assert abs(n - 1000) <= 4 * (0.05 * 0.95 * 20000) ** 0.5 + 1
    assert small.subtract(large).count() == 0
    assert sorted(small.collect()) == sorted(sample_articles(articles.repartition(7), 0.05).collect())
    assert sample_articles(articles, 1.0) is articles


def test_identical_rows_are_drawn_one_by_one(spark):
    rows = spark.range(10_000).selectExpr("1L AS page_id", "'copy' AS title", "'same text' AS text")
    counts = {n: sample_articles(rows.repartition(n), 0.05).count() for n in (1, 7)}
    assert 400 < counts[1] == counts[7] < 600
