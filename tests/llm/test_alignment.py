"""Token alignment against a brute force over whole texts and all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxpanel.llm.alignment import Aligner, align_texts, document_alignment, with_pair_counts
from rxpanel.llm.bpe import byte_symbols

# Made up for the test: characters that tokens cut, odd blanks, and strings of special tokens.
TEXTS = [None, "", "plain words here", "plain words here", "né 世界 𝒳𝒴 \x00 ok", "two  blanks\n\n and\tmore ", " ", "a▁b is changed",
         "end</s> <|endoftext|> <s>", "don't 12345 --- ...  x \x1c y", "字" * 300, "naïvé é ½"]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def brute_force(vocabularies: tuple[str, bytes], texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    symbol = {c: i for i, c in enumerate(byte_symbols())}
    found = []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(symbol[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [Aligner.piece_bytes(b.id_to_piece(i)) for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            found.append(([], [], "", []))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        links = [(x, y) for x, p, e in zip(a_ids, a_parts, a_ends) for y, q, f in zip(b_ids, b_parts, b_ends)
                 if max(e - len(p), f - len(q)) < min(e, f)]
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        groups = ";".join("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                                   for ids, ends in ((a_ids, a_ends), (b_ids, b_ends)))
                          for start, end in zip(cuts, cuts[1:]))
        found.append((a_ids, b_ids, groups, links))
    counts = Counter(pair for *_, links in found for pair in links)
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    return [(len(x), len(y), groups.count(";") + bool(x), len(links), sum(counts[p] == best[p[1]] for p in links),
             sum(counts[p] for p in links), groups) for x, y, groups, links in found]


def test_alignment_equals_brute_force(spark, vocabularies):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "pairs int, text string").withColumnRenamed("pairs", "i")
    rows = rows.withColumn("n_best", rows["i"])  # a column of its own under a new one's name
    found = with_pair_counts(align_texts(rows, *vocabularies)).orderBy("i").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found] == brute_force(vocabularies, TEXTS)


def test_empty_table(spark, vocabularies):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert with_pair_counts(align_texts(rows, *vocabularies)).count() == 0


def test_documents_of_a_table(spark, sf0001, vocabularies):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 1200").orderBy("doc_id").select("doc_id", "text")
    found = with_pair_counts(align_texts(docs, *vocabularies)).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found] == \
        brute_force(vocabularies, [d.text for d in docs.collect()])
    row = document_alignment(spark, sf0001).where("n_a > 0 and n_a < 100").first()
    groups = next(r.groups for r in found if r.doc_id == row.doc_id)
    assert row.groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
