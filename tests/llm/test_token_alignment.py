"""Token alignment against a brute-force version with the tokenizers' own encoders. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest

from twinpages.llm.token_alignment import align_tokenizers

TEXTS = [
    None,
    "",
    " ",
    "It's 12,500 Σας — naïve  words\n\n\tand   gaps",
    "the same words and the same words again",
    "the same words and the same words again",
    "<|endoftext|> </s> <unk> [INST] plain",
    "a▁b",  # its mark reads as a space, so the second side doesn't give it back
    "nul \x00 and 🙂👩‍👧 日本語テキスト ﬁ",
    "\n" * 500,
    "ab" * 3000 + " the end of the words",
]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def letters():
    """Bytes by the letters of a byte-level vocabulary."""
    from tokenizers.pre_tokenizers import ByteLevel

    shown = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    rest = iter(b for b in range(256) if b not in shown.values())
    return shown | {c: next(rest) for c in sorted(set(ByteLevel.alphabet()) - set(shown), key=ord)}


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths()[0]), SentencePieceProcessor(model_file=paths()[1])
    first.encode_special_tokens = True
    table = letters()
    docs = []
    for text in texts:
        a = [(i, bytes(table[c] for c in first.id_to_token(i))) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        want = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            docs.append([])
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            i, j = i + 1, j + 1
            while (x := sum(len(t) for _, t in left)) != (y := sum(len(t) for _, t in right)):
                if x < y:
                    left.append(a[i])
                    i += 1
                else:
                    right.append(b[j])
                    j += 1
            groups.append(([t for t, _ in left], [t for t, _ in right]))
        docs.append(groups)
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in docs]
    counts = Counter(pair for doc in links for pair in set(doc))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups, doc in zip(docs, links, strict=True):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (
            sum(len(x) for x, _ in groups),
            sum(len(y) for _, y in groups),
            len(groups),
            len(doc),
            sum(counts[p] == best[p[0]] for p in doc),
            sum(counts[p] for p in doc),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("partitions", [1, 4])
def test_alignment_equals_brute_force(spark, partitions):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_links string").repartition(partitions)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *paths()).collect()}
    assert got == dict(enumerate(brute_force(TEXTS)))
    assert got[7][0] == 0 and got[8][0] > 0


def test_an_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "one text"), (1, "one text"), (1, "one text")], "doc_id bigint, text string")
    rows = align_tokenizers(docs, *paths()).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links}
    assert align_tokenizers(docs.limit(0), *paths()).collect() == []
