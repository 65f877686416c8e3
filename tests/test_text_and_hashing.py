import pytest
from pyspark.sql import functions as F

from twinpages.functions.hashing import hash_tokens, portable_buckets, vector_indices
from twinpages.functions.minhash import minhash_signature
from twinpages.functions.text import regex_tokens, whitespace_words


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_regex_tokens_are_ascii_words(spark):
    got = one(spark, regex_tokens(F.col("t")), "The cat's café_au naïve 東京 x 42 CAT")
    assert got == ["the", "cat", "caf", "_au", "na", "ve", "42", "cat"]
    assert one(spark, regex_tokens(F.col("t")), "東京 ! a") == []


def test_regex_tokens_match_spark_ml_tokenizer(spark):
    from pyspark.ml.feature import RegexTokenizer

    texts = ["İstanbul KELVINK x_y", "  leading, trailing!! ", "один два", "a-b c--dd 9 99"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ml = RegexTokenizer(inputCol="text", outputCol="ml", pattern=r"\W+", minTokenLength=2).transform(df)
    for row in ml.select("ml", regex_tokens(F.col("text")).alias("ours")).collect():
        assert row["ml"] == row["ours"]


def test_whitespace_words_follow_unicode_rules(spark):
    # Made-up session texts exercising white space and case mapping.
    text = "ΟΔΟΣ Straße\tİstanbul cat,　cat  CAT x\r\n"
    got = one(spark, whitespace_words(F.col("t")), text)
    assert got == sorted({"οδος", "straße", "i̇stanbul", "cat,", "cat", "x"})
    assert one(spark, whitespace_words(F.col("t")), "   \t") == []
    assert one(spark, whitespace_words(F.col("t")), None) is None


def test_final_sigma_only_at_word_end(spark):
    got = one(spark, whitespace_words(F.col("t")), "ΣΟΦΟΣ ΣΟΦΟΣ. Σ")
    assert got == sorted({"σοφος", "σοφος.", "σ"})


def test_murmur3_buckets(spark):
    df = spark.createDataFrame([(["the", "cat", "date", "apple", "banana"],), ([],)], "tokens array<string>")
    rows = hash_tokens(df, num_features=1 << 18).collect()
    assert rows[0]["features"] == sorted([95889, 141363, 133480, 232349, 215640])
    assert rows[1]["features"] == []


def test_portable_hash_before_modulus(spark):
    got = one(spark, portable_buckets(F.array(F.col("t")), 1 << 40), "apple")
    assert got == [523792574]


def test_vector_indices_sparse_dense_and_type_error(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame(
        [(1, Vectors.sparse(8, [1, 5], [1.0, 1.0])), (2, Vectors.dense([0.0, 2.0, 0.0, 1.0])), (3, Vectors.sparse(4, [], []))],
        ["id", "v"],
    )
    got = {r["id"]: r["indices"] for r in vector_indices(df, "v").collect()}
    assert got == {1: [1, 5], 2: [1, 3], 3: []}
    with pytest.raises(TypeError):
        vector_indices(df, "id")


def test_minhash_fixed_values_and_empty(spark):
    coeffs = ((1562431131, 117392763), (1467211249, 102948884))
    df = spark.createDataFrame([([0, 1, 2],), ([],)], "f array<int>")
    rows = df.select(minhash_signature(F.col("f"), coeffs).alias("s")).collect()
    assert rows[0]["s"] == [728536670, 428433145]
    assert rows[1]["s"] is None


def test_signatures_by_numpy_equal_those_by_array_functions(spark):
    from twinpages.functions.minhash import coefficients_for, long_signature, minhash_signature

    rows = [([i * 7 % 262_144, i, 262_143],) for i in range(50)] + [([],), (None,), (list(range(40_000)),)]
    sets = spark.createDataFrame(rows, "features array<int>").coalesce(1)
    coefficients = coefficients_for(12)
    both = sets.select(long_signature(F.col("features"), coefficients).alias("a"), minhash_signature(F.col("features"), coefficients).alias("b"))
    assert all(r.a == r.b for r in both.collect())


@pytest.mark.parametrize("shared", [False, True])
def test_words_are_numbered_only_if_two_share_a_hash(spark, monkeypatch, shared):
    from twinpages.plans import near_duplicates as nd

    numbered = []
    encode = nd.encode_sets
    monkeypatch.setattr(nd, "encode_sets", lambda *a, **k: numbered.append(1) or encode(*a, **k))
    if shared:
        monkeypatch.setattr(nd, "word_hash", lambda word: F.length(word).cast("bigint"))
    words = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["c", "d"])], "page_id long, words array<string>")
    assert [tuple(r) for r in nd.exact_word_pairs(words).collect()] == [(1, 2, 0.0)]
    assert bool(numbered) == shared
