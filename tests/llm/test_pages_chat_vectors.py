"""URL filter, chat formatting and vector search against brute force, on small made-up rows."""

import numpy as np
import pytest

from tremor.llm import chat, neighbours
from tremor.llm.tokens import tokenizer_path
from tremor.llm.url_filter import filter_urls


def test_longest_rule_decides(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.org", "/", "allow"),
             ("b.org", "/", "block"), (None, "/", "block")]
    urls = {"http://a.net/en/1": "allow", "https://M.A.NET/en/xy?q#f": "block", "http://ba.net/en/": "block", "http://a.net": "keep",
            "ftp://b.org/": "block", "no url": "keep", "http://net.com/": "keep", "http://xb.org/": "keep", None: "keep", "": "keep"}
    pages = spark.createDataFrame([(i % 9, u, "v", "k") for i, u in enumerate(urls)], "page_id long, url string, verdict string, key string")
    rows = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="keep", filter_words=2)
    assert {r.url: r.verdict for r in rows.collect()} == urls
    nothing = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in filter_urls(pages, nothing).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), nothing).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns: texts that hold this format's own control strings, and odd rows.
    hard = [f"a {chat.TURN}user{chat.TEXT}b{chat.END}", "<|endoftext|>", "<\\|x|> <|", " lead and trail \n", "", "日本 🙂🙂 é", None]
    rows = [(i, turn, role, text) for i, text in enumerate(hard) for turn, role in ((1, "assistant"), (0, "user"), (2, "assistant"))]
    rows += [(90, None, None, "no turn"), (90, 1, "assistant", "x"), (90, 1, "assistant", "x"), (91, 0, "user", "alone")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(spark, frame, tokenizer_path("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(hard):
        text = text or ""
        assert chat.read_turns(found[i].formatted) == [("user", text), ("assistant", text), ("assistant", text)]
        assert chat.read_loss_text(found[i].formatted, found[i].spans, found[i].loss) == text * 2
    assert chat.read_turns(found[90].formatted) == [("", "no turn"), ("assistant", "x"), ("assistant", "x")]
    assert chat.read_loss_text(found[91].formatted, found[91].spans, found[91].loss) == ""
    assert chat.format_conversations(spark, frame.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_neighbours_found_and_ranked(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 600)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16)).astype(np.float32)
    vectors[100:160] = vectors[7]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5100, [0.0] * 16, 1), (5200, [float("nan")] * 16, 1), (5300, [None] * 16, 1), (5400, [1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, members int")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(spark, frame, lambda i: i % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 2000, 100))
    right = 0
    for query, got in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float))**2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(2000), distance))[:10]
        right += len(set(best.tolist()) & {i for i, _ in got})
        assert len(got) == 10 and np.allclose([s for _, s in got], distance[[i for i, _ in got]], atol=0, rtol=1e-12)
    assert right >= 0.9 * 200
    assert [i for i, _ in found[100]] == [7, *range(101, 110)]
    assert neighbours.nearest_neighbours(spark, frame.limit(0), lambda i: i % 100 == 0).count() == 0
    assert neighbours.nearest_neighbours(spark, frame.filter("vec_id in (0, 1, 2)"), lambda i: i % 100 == 0).count() == 2


@pytest.mark.parametrize("kind", ["far from zero", "tiny", "huge", "tight clusters"])
def test_neighbours_are_found_wherever_the_vectors_lie(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1000)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 16))
    vectors = {"far from zero": vectors + 1000, "tiny": vectors * 1e-25, "huge": vectors * 1e20,
               "tight clusters": vectors[rng.integers(0, 30, 2000)] + 1e-3 * vectors}[kind].astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(spark, frame, lambda i: i % 100 == 0).collect()}
    right = 0
    for query in range(0, 2000, 100):
        distance = ((vectors.astype(float) - vectors[query].astype(float))**2).sum(1)
        distance[query] = np.inf
        right += sum((query, i) in found for i in np.argsort(distance, kind="stable")[:10].tolist())
    assert right >= 0.95 * 200


def test_queries_are_not_broadcast_to_the_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    vectors = np.random.default_rng(4).normal(size=(1000, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(spark, frame, lambda i: i % 100 == 0)
    assert len(found.collect()) == 100
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
