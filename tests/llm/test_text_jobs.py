"""Token encoding, packing, document rules, URL verdicts, sharding and vector search against plain versions.

All texts, URLs and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regwatch.llm import url_filter
from regwatch.llm.byte_pairs import SPLIT, TextCodec, Transducer, encode_documents, read_ranks
from regwatch.llm.line_rules import judge_documents
from regwatch.llm.packing import choose_cuts, pack_documents
from regwatch.llm.shard_tree import Leaf, assign_shards, place, shard_tree
from regwatch.llm.top_vectors import top_products
from regwatch.llm.url_filter import Rule, judge_urls, train_url_model

PARTS = ["a", "İ.", "Été,**", "th", "ing", " ", "  ", "\n", "\t", "12", "é", "日本", "😀", "'s", "#", "!!", "aaaa", "\x85", "<|endoftext|>", "the ", "don't "]


def odd_texts(count: int = 300) -> list[str | None]:
    rng = random.Random(5)
    return [None, "", " ", "a" * 60_000, "word " * 9_000, *("".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(count))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "host", "clash") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")


def test_encoding_equals_tiktoken(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    wanted = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: row for row in encode_documents(docs).collect()}
    for i, text in enumerate(odd_texts()):
        ids = np.array(wanted.encode_ordinary(text or ""), "<u4")
        assert (found[i].n_tokens, found[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    codec = TextCodec(ranks)
    ids = np.frombuffer(codec.encode("日本語 😀 é"), "<u4")
    assert "".join(codec.decode(ids[i : i + 1] for i in range(len(ids)))) == "日本語 😀 é"  # one token at a time


def test_tokens_of_a_long_word_are_emitted_as_it_is_read():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    transducer, wanted = Transducer(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for word in ("".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "a" * 20_000, "aab" * 7000, "é" * 5000, "lich" * 4000):
        read, written, held, ids = 0, 0, 0, []

        def reader():
            nonlocal read
            for byte in word.encode():
                read += 1
                yield byte

        for some in transducer.emit(reader()):
            held = max(held, read - written)
            ids += some
            written += sum(len(transducer.tokens[i]) for i in some)
        assert held <= 200 and ids == wanted.encode_ordinary(word)


def test_packing_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    wanted = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text in enumerate(odd_texts())}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs.repartition(3), length=512).collect():
        assert row.doc_tokens == len(wanted[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(wanted[row.doc_id][row.start : row.start + row.length].tobytes())
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for held, most in [*((p, len(wanted[i])) for i, p in pieces.items()), *((s, 512) for s in sequences.values())]:
        ends = [start + length for start, length in sorted(held)]
        assert [start for start, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= most
    assert all(sum(length for _, length in pieces[i]) == len(ids) for i, ids in wanted.items())
    assert pack_documents(docs.limit(0)).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(6)
    for _ in range(50):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))]))
        fees = rng.integers(0, 6, len(places)).astype(float)
        best = [0.0] + [np.inf] * (len(places) - 1)
        for j in range(1, len(places)):
            best[j] = min(best[i] + 10 - (places[j] - places[i]) + fees[j] for i in range(j) if places[j] - places[i] <= 10)
        cuts = choose_cuts(places, fees, 10)
        cost = sum(10 - (places[j] - places[i]) + fees[j] for i, j in zip(cuts, cuts[1:], strict=False))
        assert cuts[0] == 0 and cuts[-1] == len(places) - 1 and cost == best[-1]


def test_document_rules(docs):
    found = {row.doc_id: row for row in judge_documents(docs).collect()}
    for i, text in enumerate(odd_texts()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert judge_documents(docs.limit(0)).count() == 0


def test_common_lines_of_a_host(spark):
    rng = random.Random(7)
    own = lambda n: " ".join(str(rng.random()).replace("0.", "w") for _ in range(n))
    menu = own(60)
    rows = [(i, "a", f"{menu}\n{own(20)}") for i in range(30)]  # mostly the menu
    rows += [(100 + i, "a", f"{menu.upper()}\n{own(200)}") for i in range(5)]  # mostly their own
    rows += [(200, "b", f"{menu}\n{own(20)}"), (201, None, f"{menu}\n{own(20)}")]  # other hosts
    copied = own(100)
    rows += [(300 + i, "c", copied) for i in range(40)]  # copies count once
    found = {row.doc_id: row.kept for row in judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert found == {i: i >= 100 for i, *_ in rows}


def test_common_lines_beside_copies_and_on_a_large_host(spark):
    rng = random.Random(10)
    own = lambda n: " ".join(str(rng.random()).replace("0.", "w") for _ in range(n))
    menu, notice, copied = "\n".join(own(5) for _ in range(12)), own(60), own(100)
    rows = [(i, "a", f"{menu}\n{own(20)}") for i in range(60)]  # short lines, in 60 of 561 different texts
    rows += [(100 + i, "a", own(60)) for i in range(500)]
    rows += [(1000 + i, "a", copied) for i in range(1000)]
    rows += [(3000 + i, "b", f"{notice}\n{own(20)}") for i in range(30)]  # a long line, in 30 of 1,030
    rows += [(4000 + i, "b", f"{own(60)}\nread more") for i in range(30)]  # a short line as rare stays
    rows += [(5000 + i, "b", own(60)) for i in range(970)]
    found = {row.doc_id: row for row in judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert {i for i, row in found.items() if not row.kept} == {*range(60), *range(3000, 3030)}
    assert all(found[4000 + i].n_common_words == 0 for i in range(30))


def test_common_lines_are_taken_out_of_the_text(spark):
    rng = random.Random(12)
    own = lambda n: " ".join(str(rng.random()).replace("0.", "w") for _ in range(n))
    menu, texts = own(9), {i: (own(30), own(30)) for i in range(30)}
    rows = [(i, "a", f"{menu}\n{first}\n\n {menu.upper()}\n{second}") for i, (first, second) in texts.items()]
    rows += [(100, "a", menu), (101, "a", None), (102, "b", f"{menu}\nrest"), (0, *rows[0][1:])]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    expected = {i: f"{first}\n\n{second}" for i, (first, second) in texts.items()} | {100: "", 101: None, 102: f"{menu}\nrest"}
    assert len(found) == len(rows) and {row.doc_id: row.text for row in found} == expected


def test_url_verdicts(spark):
    rules = [Rule("org", "/", "allow"), Rule("bad.org", "/x/", "block"), Rule("com", "/de/", "block")]
    urls = [
        ("http://WWW.Bad.org/x/1", "www.bad.org", "/x/1", "bad.org/x/", "block"), ("http://bad.org/y", "bad.org", "/y", "org/", "allow"),
        ("http://notbad.org/x/?a=1", "notbad.org", "/x/", "org/", "allow"), ("https://a.com/de/#t", "a.com", "/de/", "com/de/", "block"),
        ("http://a.org", "a.org", "", None, None), ("no url", "", "", None, None), (None, "", "", None, None),
        ("http://a.com/fr?u=http://b.org/", "a.com", "/fr", None, None), ("http://a.net/" + "z" * 50_000, "a.net", "/" + "z" * 50_000, None, None),
    ]
    pages = spark.createDataFrame([(i, url[0], "clash") for i, url in enumerate(urls * 3)], "page_id long, url string, entropy string")
    found = {row.page_id: row for row in judge_urls(pages, rules, train_url_model(pages, rules)).collect()}
    assert len(found) == len(urls) * 3
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        row = found[i]
        assert (row.host, row.path, row.rule, row.entropy) == (host, path, rule, "clash")
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    empty = pages.limit(0)
    assert judge_urls(empty, rules, train_url_model(empty, rules)).count() == 0


def test_url_trees_learn_from_the_rules(spark):
    rng = random.Random(8)
    url = lambda host, bad: f"http://{host}/" + ("".join(rng.choices("0123456789", k=30)) + "?a=1&b=2" if bad else "news/today")
    rows = [(i, url(f"h{i}.{'bad' if i % 2 else 'good'}.org" if i < 400 else f"h{i}.net", i % 2)) for i in range(500)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = [Rule("bad.org", "/", "block"), Rule("good.org", "/", "allow")]
    found = judge_urls(pages, rules, train_url_model(pages, rules)).where("rule is null").collect()
    assert len(found) == 100 and all((row.verdict == "block") == bool(row.page_id % 2) for row in found)


def test_url_trees_learn_from_every_ruled_url(spark):
    hosts = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 'bad', 'good') as kind")
    pages = hosts.selectExpr("id as page_id", "concat('http://h', id, '.', kind, '.org/', id) as url")
    model = train_url_model(pages.union(pages), [Rule("bad.org", "/", "block"), Rule("good.org", "/", "allow")], trees=1, folds=1)
    assert model.prior == pytest.approx(1 / 3, abs=1e-9)  # their true share, copies counted once


def test_few_urls_are_trained_on_in_few_tasks(spark, monkeypatch):
    parts = []
    fit = url_filter._fit
    monkeypatch.setattr(url_filter, "_fit", lambda chosen, trees: parts.append(chosen.rdd.getNumPartitions()) or fit(chosen, trees))
    monkeypatch.setattr(url_filter, "ROWS_PER_TASK", 100)
    pages = spark.range(250).selectExpr("concat('http://h', id, if(id % 3 = 0, '.bad', '.good'), '.org/') as url").repartition(50, "url")
    train_url_model(pages, [Rule("bad.org", "/", "block"), Rule("good.org", "/", "allow")], trees=1, folds=1)
    assert parts and set(parts) <= {1, 2, 3}


def test_url_trees_block_nothing_where_they_prove_wrong(spark):
    rng = random.Random(9)
    hosts = {"k.com": "block", "x.com": "allow", "y.com": "block", "z.com": "allow"}  # nothing in these URLs tells the verdict but the host itself
    rows = [(i, f"http://{rng.choice([*hosts, 'v.com', 'q.com'])}/news/{rng.randrange(10**6)}") for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = [Rule(host, "/", verdict) for host, verdict in hosts.items()]
    found = judge_urls(pages, rules, train_url_model(pages, rules))
    assert found.where("rule is null and verdict = 'block'").isEmpty()
    assert found.where("rule is not null and verdict = 'block'").count() > 200


def test_shards_move_only_into_the_new_one(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = assign_shards(many, shard_tree(), shard_tree(added=1)).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 40)
    assert len(slots) == 40 and all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert 350 < sum(row.grown_shard == 40 for row in rows) < 650
    odd = {row.doc_id: row for row in assign_shards(docs, shard_tree(), shard_tree(added=1)).collect()}
    assert len(odd) == docs.count() and odd[0].size == 16 and odd[0].text_crc32 == 0 and isinstance(odd[0].shard, int)


def test_a_weight_moves_rows_only_into_its_subtree(spark):
    before = shard_tree(2, 2, 2)
    after = [Leaf(x.region, x.rack, x.shard, 3.0 if x.shard == 0 else 1.0) for x in before]
    rows = spark.range(5_000).select(place(F.col("id"), before).alias("a"), place(F.col("id"), after).alias("b")).collect()
    moved = [(row.a, row.b) for row in rows if row.a != row.b]
    assert moved and all(b // 4 == 0 for a, b in moved if a // 4 == 1)  # other region: only into the heavier one
    assert all(b // 2 == 0 for a, b in moved if a // 4 == 0)  # within the region: only into the heavier rack


def test_top_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 0.3, (400, 12)).round(2)
    vectors[50:150] = vectors[50]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (950, [float("inf")] * 12), (960, [0.0] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in top_products(frame, F.col("vec_id") % 10 == 0, block=64).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    ids, scaled = np.array([*range(400), 960]), np.floor(256 * np.vstack([vectors, np.zeros(12)])).astype(int)
    for i in np.flatnonzero(ids % 10 == 0):
        scores = scaled @ scaled[i]
        wanted = [(int(ids[j]), int(scores[j])) for j in np.lexsort((ids, -scores)) if j != i][:5]
        assert found.pop(int(ids[i])) == wanted
    assert not found
    assert top_products(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
