"""Operators on documents against brute force, on small made-up texts with odd rows among them."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tremor.llm import decontamination, packing, quality, simhash, substrings, token_store, toxicity
from tremor.operators.components import connected_components
from tremor.llm.tokens import TextEncoder, read_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, key long, ranges string, label int"
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdeorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def made_up_text(n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", ". "]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = made_up_text(80)
    found = {i: made_up_text(rng.randint(1, 300)) for i in range(40)}
    found |= {50: None, 51: "", 52: " \n\t ", 53: "one", 54: "two words", 55: found[3], 56: found[3], 57: found[3].upper()}
    found |= {60 + i: made_up_text(30) + passage + made_up_text(40) for i in range(6)}
    found |= {70: "same " * 200, 71: "same " * 130, 72: "ab cd " * 90, 73: "x ab cd " + "ab cd " * 70, 74: made_up_text(9000)}
    found |= {80: "ÉÀ œuvre　naïve   \n x\x1cy <|endoftext|> 'tis it's 12345 ...!!", 81: "日本語 " * 60}
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The further columns have names that operators use within.
    return spark.createDataFrame([(i, t, None, 1, "r", None) for i, t in texts.items()], SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(texts, name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(read_tokenizer(tokenizer_path(name)), cache_words=50)
    values = [*texts.values(), "a \n \n b", "a   b  ", "\n\n", " a", "!\x1c!", "é ́x"]
    for text, ids in zip(values, encoder.encode_batch(values)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(spark, documents, texts):
    rows = packing.pack_documents(spark, documents, tokenizer_path("word_bpe_49k.json"), length=128, open_windows=4).collect()
    encoder = TextEncoder(read_tokenizer(tokenizer_path("word_bpe_49k.json")))
    for doc_id, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == encoder.encode_batch([text])[0] + b"\1\0\0\0"
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(pieces[-1]) <= 128
    assert sum(r.length for r in rows) > 0.95 * 128 * len(sequences)


def test_token_store_round_trip(spark, documents, texts, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(spark, documents, path, tokenizer_path("byte_bpe_50k.json"), segment_ids=5000)
    encoder, start = TextEncoder(read_tokenizer(tokenizer_path("byte_bpe_50k.json"))), 0
    for row in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = encoder.encode_batch([texts[row.doc_id]])[0] + bytes(4)
        assert (row.start, bytes(row.ids)) == (start, ids)
        start += len(ids) // 4


def slow_fingerprint(text: str | None) -> int:
    words = words_of((text or "").encode().lower().decode())
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def lowest_reachable(nodes, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicate_groups(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 2)  # also takes the way for crowded buckets
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    label = lowest_reachable(prints, pairs)
    rows = simhash.near_duplicate_groups(spark, documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], label[i]) for i in prints}


def test_links_within_a_crowd_of_fingerprints(spark):
    base, bits = rng.getrandbits(64), [rng.sample(range(64), rng.randint(0, 5)) for _ in range(300)]
    prints = np.unique(np.array([base ^ sum(1 << b for b in x) for x in bits], np.uint64))
    a, b = simhash._local_links(prints, np.arange(len(prints)), 2)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 2]
    assert lowest_reachable(range(len(prints)), list(zip(a.tolist(), b.tolist()))) == lowest_reachable(range(len(prints)), near)


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, 3), (3, 5), (7, 7), (9, 3), (200, 5)]
    rows = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(rows) == {i: 100 for i in range(101, 131)} | {5: 3, 9: 3, 200: 3}


def test_repeated_passages(spark, documents, texts):
    seen, expected = {}, {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), doc_id) < doc_id:
                gone[i:i + 20] = [True] * 20
        expected[doc_id] = ([w for w, g in zip(words, gone) if not g], len(words), sum(gone))
    rows = substrings.remove_repeated_passages(spark, documents, window=20, keep=("key", "ranges")).collect()
    assert {r.doc_id: (words_of(r.text), r.n_words, r.n_removed) for r in rows} == expected
    assert all((r.key, r.ranges) == (1, "r") for r in rows)
    assert {r.doc_id: r.text for r in rows}[0] == texts[0]


def test_leaks_also_when_reworded(spark, documents, texts):
    items = {i: ". ".join(made_up_text(12).replace(".", "").strip() for _ in range(3)) + "." for i in range(5)}
    reworded = items[1].split()
    reworded[4], reworded[11] = "other", "words"
    more = {900: f"{made_up_text(50)} {items[0]} {made_up_text(50)}", 901: " ".join(reworded), 902: items[2][:25]}
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "")], "item_id long, text string")
    leaks = decontamination.find_leaks(spark, docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(900, 0), (901, 1)}


def test_passages_are_counted_right_when_running_sums_wrap_around():
    places = [list(range(700)), [3, 40]]
    batch = pa.record_batch([pa.array([1, 2]), pa.array(places, pa.list_(pa.int32())), pa.array([[0] * 700, [1, 0]], pa.list_(pa.int32()))],
                            names=["doc_id", "places", "terms"])
    stretches = decontamination.Stretches(batch, 10)
    sums = stretches.running_sums(np.array([[1, 0], [0, 1]], np.uint8), 0, len(stretches))
    assert (sums[20:71] - sums[:51]).tolist() == [[200, 0]] * 51
    assert (sums[71:] - sums[70]).tolist() == [[0, 1]] * 4 + [[1, 1]]


def test_reworded_leak_in_a_third_of_all_documents(spark):
    item = " ".join(rng.sample(WORDS[:200], 30))
    rows = []
    for i in range(600):
        words = item.split()
        for at in rng.sample((2, 7, 12, 17, 22), 4):  # each replaced word stays in some of the leaks
            words[at] = rng.choice(WORDS[200:])
        around = [" ".join(rng.choices(WORDS[200:], k=40)) for _ in range(2)]
        rows.append((i, f"{around[0]} {' '.join(words)} {around[1]}" if i % 3 == 0 else " ".join(around)))
    for at in (4, 14, 24):  # and these in none
        item = " ".join(f"rare{at}" if n == at else w for n, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(rng.choices(WORDS, k=30)))], "item_id long, text string")
    leaks = decontamination.find_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(i, 1) for i in range(0, 600, 3)}


def test_items_listed_one_after_another_beside_a_long_one(spark):
    items = {i: " ".join(rng.choices(WORDS, k=n)) for i, n in enumerate([15] * 5 + [40] * 50 + [1000])}
    docs = [(1, " ".join(items[i] for i in rng.sample(range(55), 55))), (2, " ".join(rng.choices(WORDS, k=2000))), (3, items[55]),
            *((10 + n, " ".join(rng.choices(WORDS, k=n)) + " " + items[7]) for n in range(12))]
    leaks = decontamination.find_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(20, "doc_id"),
                                       spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1, i) for i in range(55)} | {(3, 55)} | {(10 + n, 7) for n in range(12)}


@pytest.mark.parametrize("end", [".", ". ..."])
def test_answer_of_common_words(spark, end):
    questions = {i: " ".join(rng.choices(WORDS, k=20)) for i in range(8)}
    answer = "it was all of them"
    benchmark = [(i, f"{q}. {answer}{end}") for i, q in questions.items()]
    docs = [(1, f"{questions[1]}. {answer}"), (2, questions[2]), *((i, answer) for i in range(10, 40))]
    leaks = decontamination.find_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1, 1)}


def test_partial_matrices_are_added_in_two_steps(spark):
    rows = [(b, p // 8, np.full(4, p + b, np.float32).tobytes()) for b in range(3) for p in range(40)]
    sums = decontamination._add_blocks(spark.createDataFrame(rows, decontamination.PARTIAL))
    assert {r.block: np.frombuffer(r.total, np.float32).tolist() for r in sums.collect()} == {b: [780 + 40 * b] * 4 for b in range(3)}
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInPandas") == 2


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up insults mark toxic texts; signs after every word mark poor ones.
    rows = []
    for i in range(600):
        toxic, good, text = i % 4 == 0, i % 3 > 0, made_up_text(80)
        words = text.split()
        if toxic:
            words[5], words[40] = "blorfhead", "bl0rfhead"
        rows.append((i, "".join(w + (" " if good else "### ") for w in words), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_held_out_accuracy(spark, labelled, label):
    texts = labelled.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-2, "")], "doc_id long, text string"))
    if label == "toxic":
        scores = toxicity.score_toxicity(spark, texts, toxicity.fit_lexicon(spark, texts, labelled)).collect()
    else:
        scores = quality.score_quality(spark, texts, quality.fit_quality(spark, texts, labelled)).collect()
    truth = {r.doc_id: r[label] for r in labelled.collect()}
    held_out = [(s, truth[i]) for i, s in scores if i >= 0 and zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(scores) == 603 and all(0 <= s <= 1 for _, s in scores)
    assert sum((s >= 0.5) == t for s, t in held_out) > 0.95 * len(held_out) > 50


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int, quality int")
    store = str(tmp_path / "store")
    token_store.write_token_store(spark, none, store, tokenizer_path("byte_bpe_50k.json"))
    benchmark = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    for result in (packing.pack_documents(spark, none, tokenizer_path("word_bpe_49k.json")), token_store.read_token_store(spark, store),
                   simhash.near_duplicate_groups(spark, none), substrings.remove_repeated_passages(spark, none),
                   toxicity.score_toxicity(spark, none, toxicity.fit_lexicon(spark, none, none)),
                   quality.score_quality(spark, none, quality.fit_quality(spark, none, none)),
                   decontamination.find_leaks(spark, none, benchmark), decontamination.find_leaks(spark, none, benchmark.limit(0))):
        assert result.count() == 0


def test_kept_text_has_the_checksum_of_its_words(spark, odd_dir):
    rows = {r.doc_id: r for r in substrings.kept_passages(spark, odd_dir).collect()}
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        if not rows[r.doc_id].n_removed:
            assert rows[r.doc_id].kept_sha256 == hashlib.sha256(" ".join(words_of(r.text)).encode()).hexdigest()


def test_passages_of_common_words_are_no_candidates():
    common, rare = list(range(9)), list(range(9, 30))
    weights = np.array([1.0] * 9 + [5.0] * 21)
    item = decontamination.Item(1, common + rare[:11], set())
    tells, enough = decontamination._telling_terms([item], weights, 0.6)
    assert tells[common * 5].sum() < enough[0]
    for _ in range(300):  # whatever overlaps enough stays one
        passage = [x if rng.random() < 0.7 else rng.choice(common + rare) for x in item.terms]
        if decontamination.common_subsequence(decontamination.places_of(item.terms), 20, passage) >= 12:
            assert tells[passage].sum() >= enough[0]


def test_words_are_those_of_the_pattern(texts):
    for text in [*texts.values(), "a_b c-d, e\x00f", "it’s «so»… ¿no?", "_", "x² ½ ก็ é z", "a\x1cb́c"]:
        assert decontamination.words_of(text or "") == decontamination.WORD.findall(text or "")
