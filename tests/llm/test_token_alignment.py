"""The alignment of two tokenizers against whole texts, all pairs of tokens, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

from busflow.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, align_tokenizers, document_token_alignment
from tests.conftest import sf_dir


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]


def _spans(tokens):
    ends, at = [], 0
    for i, data in tokens:
        ends.append((i, at, at + len(data)))
        at += len(data)
    return ends


def _brute_force(texts):
    """Each text's measures by comparing every token of A with every token of B."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    byte_level, piece = _files()
    a_model = Tokenizer.from_file(byte_level)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=piece)
    letters = {c: b for c, b in zip(
        map(chr, [*range(33, 127), *range(161, 173), *range(174, 256), *range(256, 324)]),
        [*range(33, 127), *range(161, 173), *range(174, 256), *range(33), *range(127, 161), 173], strict=True)}
    assert decoders.ByteLevel().decode(["Ġ"]) == " " and letters["Ġ"] == 32

    def b_bytes(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i)))
             for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, b_bytes(i)) for i in b_model.encode(text or "")]
        if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
            aligned.append(None)
            continue
        a, b = _spans(a), _spans(b)
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, s, e in a if low <= s and e <= high], [i for i, s, e in b if low <= s and e <= high])
                  for low, high in zip([0, *shared], shared)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for x in aligned if x for link in x[3])
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*x[:2], len(x[2]), len(x[3]), sum(counts[k] == most[k[1]] for k in x[3]), sum(counts[k] for k in x[3]),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in x[2]).encode()).hexdigest())
            if x else (0, 0, 0, 0, 0, 0, "") for x in aligned], counts


def test_alignment_equals_all_pairs_of_tokens(spark):
    rnd = random.Random(1)
    parts = ["the", "internationally", "naïve", "çà", "数据", "🙂", "don't", "12345", "--", "\n", "\t", " ", "  ", "\r\n", " ",
             "é", "<s>", "<|endoftext|>", "</s>", "\x1c", "\x00", "{", "}", "ﬁ", "Ａ"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(300)]
    texts += [" ".join(rnd.choices(parts[:9], k=60)) for _ in range(50)]
    texts += [None, "", " ", "a ", " a", "a\n b", "a \n", "a▁b", "the " * 1000, *texts[:5], *["copy of a text"] * 40]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    want, counts = _brute_force(texts)
    rows, pairs = align_tokenizers(df, *_files())
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert {(r.a, r.b): r.links for r in pairs.collect()} == dict(counts)
    assert align_tokenizers(df.limit(0), *_files())[0].count() == 0


def test_every_document_has_its_measures(spark):
    rows = document_token_alignment(spark, sf_dir("odd"))
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet")
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert rows.count() == docs.count()
    assert rows.where("n_links < greatest(n_a, n_b) or n_best > n_links or count_sum < n_links").count() == 0
