"""Tokenising, coding, packing, scoring and fingerprints against plain computations."""

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skuforge.llm import byte_bpe, fingerprint, jobs, lmscore, packing, pii, quality, rangecoder, tokenfiles, toxicity
from skuforge.llm.classify import as_bytes, labelled_sample
from skuforge.llm.slicetokens import vocabulary, word_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: short forms, runs of blanks, several scripts, marks that belong to other letters.
PARTS = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", " ", "é", "é", "日本", "7", "½", "!", "-", "😀", "Σ", "A", "<|endoftext|>", "\r\n", "\0"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    return ["", " ", "word " * 3000, "x" * 5000] + ["".join(pick.choices(PARTS, k=pick.randint(0, 12))) for _ in range(1500)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(7, texts[7], "extra"), (9000, None, None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


def _ids(texts, name):
    tokenizer = Tokenizer.from_str(vocabulary(name).decode())
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(documents, texts):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        text = "no id" if r.doc_id is None else "" if r.doc_id == 9000 else texts[r.doc_id]
        assert r.ids == library.encode_ordinary(text) and bytes(r.content) == text.encode()
        assert all(text.encode()[a:].startswith(library.decode_single_token_bytes(t)) for a, t in zip(r.starts, r.ids))


def test_words_are_encoded_as_in_whole_texts(texts):
    ids, lengths = word_tokens(vocabulary("word_bpe_49k.json"))(*as_bytes(texts))
    ends = np.cumsum(lengths)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, lengths)] == _ids(texts, "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 255, 257, 70_000])
def test_range_coder_round_trip_and_checksum(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 49_000).astype(np.uint32)
    block = rangecoder.encode_block(ids)
    assert (rangecoder.decode_block(block) == ids).all()
    if n > 2:
        with pytest.raises(ValueError):
            rangecoder.decode_block(block[:-1] + bytes([block[-1] ^ 1]))


def test_token_files_give_back_all_ids_in_order(spark, documents, texts, tmp_path):
    tokenfiles.write_token_files(documents, vocabulary("word_bpe_49k.json"), f"{tmp_path}/ids", block_ids=500)
    rows = sorted(tokenfiles.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(texts) + 3
    expected, start = _ids(texts, "word_bpe_49k.json"), 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and (r.doc_id in (None, 9000) or ids == expected[r.doc_id] + [1])
        start += len(ids)


def test_packing_places_every_id_once_within_all_limits(documents, texts):
    limits = packing.Limits(tokens=64, segments=5, loss_tokens=40)
    rows = packing.pack(documents.withColumn("prompt", F.col("doc_id") % 7), vocabulary("byte_bpe_50k.tiktoken"), limits,
                        prompt_tokens="prompt").collect()
    expected, sequences, found = _ids(texts, "byte_bpe_50k.json"), {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        used = sequences.setdefault(r.sequence_id, [0, 0, 0])
        assert r.offset == used[0]
        loss = len(ids) - min(max((r.doc_id or 0) % 7 - r.start, 0), len(ids))
        sequences[r.sequence_id] = [used[0] + len(ids), used[1] + 1, used[2] + loss]
        found.setdefault(r.doc_id, []).append((r.start, ids))
    assert all(a <= 64 and b <= 5 and c <= 40 for a, b, c in sequences.values())
    for i, ids in enumerate(expected):
        if i != 7:  # doc 7 is there twice
            assert [x for _, piece in sorted(found[i]) for x in piece] == ids + [0]


def test_scores_follow_the_counts(spark):
    rows = [(i, t) for i, t in enumerate(["A b c", "a B d", "", None, "a b", "new words a b", "a b c a b c"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in rows}
    count = Counter(w for i, ws in words.items() if i % 4 for w in ws)
    total, kinds = sum(count.values()), len(count)
    for block_bytes in (20, 10_000):  # several blocks give what one block gives
        got = {r.doc_id: r for r in lmscore.score_documents(docs, F.col("doc_id") % 4 == 0, block_bytes).collect()}
        assert len(got) == len(rows)
        for i, ws in words.items():
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), total)
            assert got[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in ws))
        scores = {i: r.score for i, r in got.items()}
        assert block_bytes == 20 or scores == pytest.approx(before)
        before = scores
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_scores_equal_a_plain_backoff_automaton(spark, monkeypatch):
    monkeypatch.setattr(lmscore, "STRETCH", 8)  # long texts are read in several stretches
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices("abcdefgh", weights=range(1, 9), k=pick.randint(0, 40)))) for i in range(60)]
    rows += [(60, None), (61, "new new a b new c d"), (62, rows[1][1]), (None, "a b c")]
    tokens = lambda text: (text or "").split() + ["</s>"]
    arcs: dict[tuple, Counter] = {}
    for i, text in rows:
        words = tokens(text)
        for j, word in enumerate(words if (i or 0) % 4 else []):
            for n in range(min(j, 2) + 1):
                arcs.setdefault(tuple(words[j - n : j]), Counter())[word] += 1
    root, prior = arcs[()], {1: 7.0, 2: 3.0}

    def chance(state, word):
        if not state:
            return (root[word] + 1) / (root.total() + len(root) + 1)
        return (arcs[state][word] + prior[len(state)] * chance(state[1:], word)) / (arcs[state].total() + prior[len(state)])

    def score(text):
        state, total = (), 0.0
        for word in tokens(text):
            total += math.log10(chance(state, word))
            state = (*state, word)[-2:]
            while state not in arcs:
                state = state[1:]
        return total

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.coalesce("doc_id", F.lit(0)) % 4 == 0
    for block_bytes in (200, 1 << 20):
        got = lmscore.score_documents(docs, held_out, block_bytes, priors=((7.0,), (3.0,))).collect()
        assert sorted((r.doc_id or -1, round(r.score, 6)) for r in got) == sorted((i or -1, round(score(t), 6)) for i, t in rows)


def test_entropy_of_every_window():
    texts = ["hello world " * 20, "", "abc", "x" * 90 + "The quick brown fox jumps over the lazy dog. " * 3]
    data, offsets = as_bytes(texts)
    levels = fingerprint.entropy_levels(data, offsets)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        for i in range(b - a):
            share = np.array(list(Counter(text[i : i + 64]).values())) / 64
            expected = 999 * -((share * np.log2(share)).sum() / 6)
            assert levels[a + i] == -1 if i + 64 > len(text) else abs(levels[a + i] - expected) <= 1


def test_fingerprints_of_edited_and_other_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "PART_BYTES", 20_000)  # several ranges
    pick = random.Random(2)
    texts = [" ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(pick.randint(60, 200))) for _ in range(80)]
    texts[5] = texts[50]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)] + [(1000, None), (1001, "é" * 7)], "doc_id long, text string")
    order = sorted([(i * 3, t) for i, t in enumerate(texts)] + [(1000, ""), (1001, "é" * 7)], reverse=True)
    got = {r.doc_id: r for r in fingerprint.compare_with_successors(docs).collect()}
    assert len(got) == len(order)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        assert got[i].edited == text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert i >= 1000 or got[i].near_edited > 0.4 > got[i].near_next
    assert got[15].fingerprint == got[150].fingerprint


def test_fingerprints_of_short_and_long_texts_are_comparable():
    pick = random.Random(8)
    text = lambda size: "".join(pick.choices("etaoinshrdlu ", k=size))
    ranks = np.arange(fingerprint.LEVELS)
    like = lambda a, b: fingerprint.likeness(*fingerprint.digests(*as_bytes([a, b]), ranks))
    for _ in range(20):
        for size, other in ((518, 507), (511, 512), (512, 511), (300, 6000), (6000, 300)):
            common = text(min(size, other) * 2 // 3)
            a, b = common + text(size - len(common)), common + text(other - len(common))
            assert like(a, b) > 0.4 > like(a, text(other))
    plain = "ab" * 2000  # without improbable windows
    assert like(plain, plain[:3000] + text(1000)) > 0.4
    assert like("", text(600)) == like(text(600), "") == 0 and like("", "") == 1


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    rows = [(1, "a@b.org c@d.org 10.0.0.1 +49 30 1234567"), (2, "10.0.0.1, 10.0.0.2, 4111 1111 1111 1111"), (3, None), (4, "+49 30 1234567 a@b.org")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 0, 1), (2, 0, 2, 1, 0), (3, 0, 0, 0, 0), (4, 1, 0, 0, 1)]


def test_personal_data_equals_a_plain_search(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, span):
        digits = re.sub("[^0-9]", "", span)
        doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(x) < 256 for x in span.split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    # Made-up addresses and numbers, some of them broken on purpose.
    bits = ["@", "a", "b.com", ".", "12", "4111 1111 1111 1111", " ", "-", "+", "+1 (555) 123-4567", "10.0.0.1", "256.1.1.1", "_", "é", "😀",
            "x@y.example", "_q@r.example", "\n", "0", "79927398713", "call 555-123-4567", "bob [at] mail [dot] com"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 12))) for _ in range(3000)] + [None, "9" * 20_000, "a" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = docs.select("doc_id", "text", pii.candidate_spans(F.col("text")).alias("spans")).checkpoint()
    kept = pii.fit_classifier(found).keep(F.col("spans"))
    strict = F.filter("spans", lambda s: s["strict"])
    for r in found.select("doc_id", pii.describe(strict).alias("base"), pii.describe(kept).alias("all"),
                          pii.redact(F.coalesce("text", F.lit("")), strict).alias("clean")).collect():
        text = texts[r.doc_id] or ""
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(plain.items())
                       for m in re.finditer(p, text) if valid(kind, m.group()))
        assert r.base == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        assert set(filter(None, r.base.split(","))) <= set(r.all.split(","))
        assert spans or r.clean == text


def test_classifiers_on_texts_held_back():
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9)))
    # Invented insults, with misspellings that only the second half of the texts has.
    texts, toxic, good = [], [], []
    for i in range(1200):
        words = [word() for _ in range(pick.randint(10, 120))]
        toxic.append(int(i % 4 == 0))
        good.append(int(i % 3 != 0))
        if toxic[-1]:
            words[pick.randrange(len(words))] = pick.choice(["blorgface", "zwickel"] if i < 600 else ["blorgfaces", "zzwickel", "blorgface"])
        texts.append(" ".join(words) if good[-1] else " ".join(w + "%%%" for w in words))
    for module, labels in ((toxicity, toxic), (quality, good)):
        model = module.train(texts[:600], np.array(labels[:600]))
        scores = model(*as_bytes(texts[600:]))
        assert ((scores >= 0.5) == np.array(labels[600:])).mean() > 0.97
        assert ((0 <= (s := model(*as_bytes(["", " ", "\n"])))) & (s <= 1)).all()
        assert len(module.train([], np.zeros(0, int))(*as_bytes(["a"]))) == 1


def test_toxic_passages_are_found_anywhere_in_text_without_spaces():
    pick = random.Random(10)
    signs = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    # Random signs with an invented insult somewhere.
    insult, texts, toxic = "龘龖龗", [], []
    for i in range(1000):
        run = pick.choices(signs, k=pick.randint(60, 150))
        toxic.append(i % 2)
        if toxic[-1]:
            run.insert(pick.randint(20, len(run)), insult)
        texts.append("".join(run))
    model = toxicity.train(texts[:600], np.array(toxic[:600]))
    assert ((model(*as_bytes(texts[600:])) >= 0.5) == np.array(toxic[600:])).mean() > 0.95


def test_every_part_of_a_long_word_counts():
    word = "".join(random.Random(11).choices("etaoinshrdlu", k=200))
    slots = set(toxicity.word_grams(*as_bytes([word]))[0].tolist())
    for i in range(196):
        part = toxicity.word_grams(*as_bytes([word[i : i + 5]]))[0]
        assert slots.issuperset(part[[1, 2, 3, 6, 7, 10]].tolist())  # its n-grams that don't touch an edge


def test_labelled_sample_uses_long_texts_when_short_ones_are_few(spark):
    texts = [(i, "x" * (50 if i % 10 == 0 else 150)) for i in range(200)] + [(200, "y" * 5000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 3)) for i, _ in texts], "doc_id long, toxic long")
    found, toxic = labelled_sample(docs, labels, "toxic", F.lit(True), 40, max_bytes=100, fill=True)
    assert sum(map(len, found)) <= 4000 and found.count("x" * 50) >= 15
    assert 0 < toxic.sum() < len(toxic) and "x" * 150 in found
    with pytest.raises(ValueError):
        labelled_sample(docs, labels.where("toxic = 0"), "toxic", F.lit(True), 40)
