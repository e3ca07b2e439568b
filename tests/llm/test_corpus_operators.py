"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, ids and credentials here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxpanel.llm import bpe, chat, components, credentials, leaks, orderhash, quality, simhash, suffixes, toxicity, urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "\n\t", "a", "The cat sat on the mat.", "The cat sat on the mat.", "é" * 900, "x " * 3000,
             "日本語 😀 Σας", "<|endoftext|> '' \\ <|end|>\n", "word " * 20000]


@pytest.fixture()
def odd_docs(spark):
    rows = [(None if i == 3 else i // 2, t, "kept", 0.25) for i, t in enumerate(ODD_TEXTS)]
    # The last two columns clash with names that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, leaks string, score double")


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count))


def test_encoding_equals_the_library():
    library, own = Tokenizer.from_file(VOCABULARY), bpe.WordBpe(bpe.load_bpe(VOCABULARY))
    rng = random.Random(1)
    parts = ["a", "aa", "Σ", "ς", "İ", "é", "\x1c", "\x85", " ", "\n", "'s", "'LL", "<|startoftext|>",
             "<|ENDOFTEXT|>", "<|", "日本", "12", "½", "😀", "​", "the", "!!", "\x00", "_"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, decoded = own.encode(texts)
    for text, found, back in zip(texts, ids, decoded):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == expected
        assert back == library.decode(expected, skip_special_tokens=False)


def test_every_operator_keeps_odd_rows(spark, odd_docs):
    count = odd_docs.count()
    items = spark.createDataFrame([(1, "the cat sat on the mat"), (2, None), (3, "?!")], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1, 0), (2, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = leaks.find_leaks(odd_docs, items).select(F.size("leaks").alias("n")).collect()
    assert len(found) == count and sum(r.n for r in found) == 2
    scored = [quality.score_quality(odd_docs, quality.train_quality(odd_docs, labels)),
              toxicity.score_toxicity(odd_docs, toxicity.train_toxicity(odd_docs, labels.where("toxic = 0")))]
    assert all(0 <= r.score <= 1 for df in scored for r in df.collect())
    for df in (*scored, bpe.encode_texts(odd_docs, bpe.load_bpe(VOCABULARY)), credentials.find_secrets(odd_docs),
               simhash.near_duplicate_groups(simhash.add_fingerprints(odd_docs)), suffixes.remove_repeats(odd_docs),
               orderhash.add_order_fingerprints(odd_docs, {"fingerprint": "text"}), credentials.redact_secrets(odd_docs)):
        assert df.count() == count
    assert leaks.drop_leaked(odd_docs, items).columns == odd_docs.columns
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_every_operator_takes_an_empty_table(spark, odd_docs):
    none, items = odd_docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(none, labels)
    for df in (bpe.encode_texts(none, bpe.load_bpe(VOCABULARY)), credentials.find_secrets(none), leaks.find_leaks(none, items),
               quality.score_quality(none, quality.train_quality(none, labels)), toxicity.score_toxicity(none, model),
               simhash.drop_near_duplicates(none), suffixes.remove_repeats(none)):
        assert df.count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  brown\tfox JUMPS over the quick brown fox jumps"
    split = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(split[i:i + 3]), 42) for i in range(len(split) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash([text, ""]).tolist() == [expected, 0]


def test_near_fingerprints_are_all_linked(spark):
    rng, values = random.Random(3), set()
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 60])):
            value = base
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    bits = np.array(sorted(values), dtype=np.uint64)
    rows = list(enumerate(bits.view(np.int64).tolist()))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    root = list(range(len(bits)))
    for _ in range(len(bits)):  # spread the smallest id until nothing changes
        new = [min(root[j] for j in np.flatnonzero(np.bitwise_count(bits ^ b) <= 2)) for b in bits]
        if new == root:
            break
        root = new
    assert found == dict(enumerate(root))


def test_edit_distance_and_leaks_with_edits():
    def brute(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
            row = new
        return min(row)

    rng = random.Random(5)
    for _ in range(500):
        item, text = "".join(rng.choices("abc", k=rng.randint(1, 70))), "".join(rng.choices("abc", k=rng.randint(0, 90)))
        assert leaks.edit_distance_within(item, text) == brute(item, text)
    item = words(rng, 40)
    finder = leaks.LeakFinder([(7, item), (8, words(rng, 40))])
    edited = item[:50] + "zz" + item[51:120].upper() + item[122:]
    assert [i for i, _ in finder.find(f"{words(rng, 30)}, {edited}! {words(rng, 30)}")] == [7]
    assert finder.find(words(rng, 200)) == []
    for missing in (1, 3):  # at the head of the text
        assert finder.find(f"{item[missing:]} {words(rng, 30)}") == [(7, missing)]


def test_weak_credential_parts_count_only_together():
    key, weak = "AKIA" + "Q7" * 8, "wJalrXUtnFEMIbPxRfiCYzEXAMPLE9KEY"
    assert [s[0] for s in credentials.secrets_in(f"{key}\n{weak}\nhttps://host.test/x")] == ["access", "secret", "endpoint"]
    assert credentials.secrets_in(f"{weak}\nhttps://host.test/x") == []
    assert [s[0] for s in credentials.secrets_in(f"{key}\n\n{weak}")] == ["access"]
    between = "\n" + "mode = plain\n" * 40  # more than 500 characters
    for first, kind in ((key, "access"), ("login = someone", "identifier")):
        spans = credentials.secrets_in(f"{first}{between}{weak}{between}https://host.test/x")
        assert [s[0] for s in spans] == [kind, "secret", "endpoint"]
    text = 'é password: "hunter22" and ' + "0a" * 12
    spans = credentials.secrets_in(text)
    assert [s[0] for s in spans] == ["assign", "hex"]
    assert credentials.redacted(text, spans) == 'é <secret>" and <secret>'


@pytest.mark.parametrize("most", [suffixes.MOST_MEMBERS, 3, 0])
def test_repeated_strings_are_removed_like_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(suffixes, "MOST_MEMBERS", most)
    monkeypatch.setattr(suffixes, "SAMPLE", 1)
    rng = random.Random(2)
    base, texts = "".join(rng.choices("abcdefgh é", k=3000)), ["", "a" * 400, "a" * 401, "é" * 300]
    for _ in range(60):
        part = list(base[rng.randint(0, 2000):][:rng.randint(300, 1500)])
        part[rng.randrange(len(part))] = "x"
        texts.append("".join(rng.choices("ab c", k=rng.randint(0, 300))) + "".join(part) + rng.choice(["", "q" * 900, "ab" * 450]))
    texts.append(texts[-1])
    data = [t.encode() for t in texts]
    count = collections.Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    expected = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for at in range(len(d) - 399):
            if count[d[at:at + 400]] > 1:
                gone[at:at + 400] = True
        expected[i] = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), bytes(np.frombuffer(d, np.uint8)[~gone])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeats(docs).collect()} == expected


def test_a_passage_in_many_surroundings_is_not_merged_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "MOST_MEMBERS", 50)
    monkeypatch.setattr(suffixes, "SAMPLE", 1)
    rng = random.Random(9)
    passage = words(rng, 150)[:600]
    texts = [f"{words(rng, 90)} {passage} {words(rng, 90)}" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    frequent = suffixes.frequent_prefixes(docs)
    parts = [suffixes.anchors(t.encode()) for t in texts]
    frame = docs.toPandas().assign(places=[at << 16 | (at - first) << 8 | (at - last) for at, first, last, _ in parts])
    made = pd.concat(suffixes.make_runs(iter([frame]), 1, frequent))
    merged = collections.Counter(t[:8] for r in made["run"].dropna() for _, t in suffixes.front_decode(r["shared"], r["lengths"], r["rests"]))
    assert len(frequent) and max(merged.values()) <= 50
    spans = suffixes.merge_range(made)
    starts = collections.Counter()
    for doc, first, last in spans.itertuples(index=False):
        starts[doc] += last - first + 1
    assert min(starts[i] for i in range(200)) >= 201


def test_loser_tree_knows_common_prefixes():
    rng = random.Random(4)
    runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 30))) for _ in range(7)]
    merged = list(suffixes.merge_runs([suffixes.front_decode(*suffixes.front_code(r)) for r in runs]))
    assert [m[2] for m in merged] == sorted(sum(runs, []))
    assert all(m[1] == len(os.path.commonprefix([b[2], m[2]])) for b, m in zip(merged, merged[1:]))


def test_events_fold_and_turns_read_back(spark):
    log = [(1, 1, 10, "delta", "user", "Hi"), (1, 2, 11, "delta", "assistant", "He"), (1, 3, 11, "delta", None, "llo"),
           (1, 4, 12, "delta", "user", "more"), (1, 5, 11, "regenerate", None, ""), (1, 6, 11, "delta", None, "Hey<|end|>\n\\n"),
           (1, 7, 14, "delta", "user", "new"), (1, 8, 10, "edit", None, "Hello"), (2, 1, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, sequence long, message long, event string, role string, text string")
    rows = {r.conv_id: r for r in chat.render(chat.fold_events(events)).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), "formatted", "loss_spans",
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hello"), ("assistant", "Hey<|end|>\n\\n"), ("user", "new")]
    assert rows[1].loss == "Hey<|end|>\n\\n" and [tuple(t) for t in rows[2].turns] == [("", "")]
    span = rows[1].loss_spans[0]
    assert rows[1].formatted[span.start:span.start + span.length] == "Hey<\\pend|>\n\\bn"


def test_order_fingerprints_follow_the_edit_distance():
    text = words(random.Random(6), 300)
    half = len(text) // 2
    own, edited, swapped, other = (orderhash.fingerprint(t) for t in (
        text, text[:-40] + "y" * 40, text[half:] + text[:half], words(random.Random(7), 300)))

    def agree(a: str, b: str) -> int:
        return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4))

    assert orderhash.fingerprint(text) == own and len(own) == 4 * orderhash.SLOTS
    assert agree(own, edited) > agree(own, swapped) > agree(own, other)


def test_url_rules_and_classifier(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.NET/en/x?q#f"), (2, "https://x.net"), (3, "https://x.net/"), (4, None),
                                   (5, "no scheme"), (6, "http://cheap-pills.test/en/4"), (7, "http://www.garden.test/en/9")],
                                  "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[2][:3] == ("x.net", "", None) and found[3][2:] == ("net/", "block")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert (found[6][3], found[7][3]) == ("block", "allow")


def test_classifiers_on_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for job, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.88)):
        held = job(spark, base).where("held_out").join(labels, "doc_id")
        assert held.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_word_scores_tolerate_inserted_characters():
    rng = random.Random(8)
    model = toxicity.fit_word_scores({"idiot": 5.0, "moron": 5.0}, words(rng, 800).split())
    assert min(model.word_scores(["idiot", "idxiot", "mo" + "ron"])) > max(model.word_scores(["begad", "cafe"]))
    assert "idiot" in toxicity.tokens_of("you i d i o t !") and toxicity.word_of("i-d.i0ot") == "idiot"


def test_pipeline_stages_keep_document_columns(spark, data_dir):
    import corpus_pipeline

    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
    assert hashlib.sha256(b"").hexdigest() == bpe.token_digests(
        bpe.encode_texts(docs.limit(1).withColumn("text", F.lit("")), bpe.load_bpe(VOCABULARY))).first().ids_sha256
