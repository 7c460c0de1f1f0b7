"""Quality rules, the url filter and sharding, on small rows made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from wagerlens.llm import quality_rules, sharding, url_filter


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "a", " a b\x0bc\u00a0d ", "a b c a b c", "x\nx\n x\nx\n\n", "so so so so", "é 😀 | <b>"]
    texts += [" ".join(rng.choices(["w%d" % k for k in range(rng.choice([5, 30, 3000]))], k=rng.randrange(200))) for _ in range(60)]
    rows = [(k, t, None if k % 7 == 0 else f"host{k % 3}", "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")
    got = {r.doc.doc_id: r for r in quality_rules.judged(quality_rules.measured(docs)).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text), text
        assert not (r.base_failed and r.kept)
        assert r.kept or r.n_failed
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {k for k in got if got[k].kept}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_trusted_hosts_may_keep_an_odd_document(spark):
    good, odd = " ".join(f"w{k}" for k in range(60)), " ".join(f"#w{k}" for k in range(60))
    rows = [(k, good, "clean") for k in range(400)] + [(400, odd, "clean"), (401, odd, "bad")] + [(500 + k, odd if k % 2 else good, "bad") for k in range(100)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {*range(401), *range(500, 600, 2)}


def test_hosts_are_compared_with_the_average(spark):
    """A third of all documents fail a rule. Where only few do, one failed rule is forgiven; where nearly all do, so is none that is close."""
    good, close, odd = (" ".join(f"{'#' if k < n else ''}w{k}" for k in range(60)) for n in (0, 4, 20))
    rows = [(f"{host}{k}", text, host) for host, bad in (("clean", 5), ("usual", 150), ("also", 150), ("farm", 298)) for k, text in
            enumerate([odd] * bad + [close] + [good] * (299 - bad))]
    rows += [(f"many{h}-{k}", odd if k % 10 == 0 else good, f"many{h}") for h in range(9) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    count = lambda host: sum(k.startswith(host) for k in kept)
    verdicts = quality_rules.judged(quality_rules.measured(docs)).where("kept").select("doc.doc_id").collect()
    assert {r.doc_id for r in verdicts} == kept
    assert count("clean") == 300 and "farm298" not in kept and "farm299" in kept and "usual150" in kept and "usual0" not in kept


def test_urls_by_rule_and_reputation(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/x?q#f", "http://example.net/en", "https://net", "https://net/", "x://b.example.com/de/?a",
            "x://b.example.com/DE/", "a://q.org/fr/b://c", "a://notexample.com/de/", "a://h?x/en/", "a://x.net\n/en/"]
    want = [("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "/en", "net/"), ("net", "", None),
            ("net", "/", "net/"), ("b.example.com", "/de/", "example.com/de/"), ("b.example.com", "/DE/", None), ("q.org", "/fr/b://c", "org/fr/"),
            ("notexample.com", "/de/", None), ("h", "", None), ("x.net\n", "/en/", None)]
    farm = [(100 + k, "http://spam.farm.com/") for k in range(60)] + [(200 + k, f"http://ok{k % 20}.com/") for k in range(200)]
    pages = spark.createDataFrame([*enumerate(urls), *farm], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 200)) for i, _ in farm] + [(10**6, 1)], "page_id long, bad long")
    got = {r.page_id: r for r in url_filter.filtered_urls(pages, outcomes).collect()}
    assert len(got) == len(urls) + len(farm)
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(len(urls))] == want
    assert {got[k].verdict for k in range(100, 160)} == {"block"} and {got[k].verdict for k in range(200, 400)} == {"allow"}
    assert [got[k].verdict for k in (2, 3, 6, 8)] == ["allow", "block", "block", "allow"]
    unlabelled = url_filter.filtered_urls(pages, outcomes.limit(0)).collect()
    assert len(unlabelled) == len(got) and url_filter.filtered_urls(pages.limit(0), outcomes).count() == 0


def test_shards_hold_equal_sizes_and_whole_groups(spark):
    rng = random.Random(6)
    texts = [None, "", "é"] + ["t" * rng.randrange(1, 3000) + str(rng.randrange(400)) for _ in range(900)] + ["copy"] * 300
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, shard string").repartition(7)
    got = sharding.sharded(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    shards: dict = {}
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        shards.setdefault(r.shard, []).append(r)
    assert set(shards) == set(range(24))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    loads = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert max(loads) - min(loads) < 3100
    homes: dict = {}
    for r in got:
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_shards_are_repeatable_and_equal_a_direct_run(spark):
    """Few texts, many of one size: each is an item of its own, and ties go by the hash of the text."""
    texts = [f"{k:04}" * 25 for k in range(300)] + ["x" * (100 + 7 * k) for k in range(60)] + ["copy" * 30] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [{r.doc_id: r.shard for r in sharding.sharded(rows).collect()} for rows in (docs, docs.repartition(5), docs.orderBy(F.desc("doc_id")))]
    assert runs[0] == runs[1] == runs[2]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    groups = sorted((-texts.count(t) * (len(t) + 8), signed(xxhash.xxh64_intdigest(t, seed=42)), t) for t in set(texts))
    loads, home = [0] * 24, {}
    for size, _, text in groups:
        home[text] = loads.index(min(loads))
        loads[home[text]] -= size
    assert runs[0] == {k: home[t] for k, t in enumerate(texts)}


def test_hosts_against_the_average_page_and_long_suffixes(spark):
    sites = {"good.co.uk": (100, 2), "bad.co.uk": (100, 95), "a.mixed.com": (50, 20), "b.mixed.com": (1, 1), "co.uk": (1, 0), "x": (1, 1)}
    rows = [(host, k, int(k < bad)) for host, (n, bad) in sites.items() for k in range(n)] + [(f"usual{h}.org", k, int(k < 3)) for h in range(20) for k in range(10)]
    pages = spark.createDataFrame([(i, f"http://{host}/", bad) for i, (host, _, bad) in enumerate(rows)], "page_id long, url string, bad int")
    verdicts = {(r.host, r.verdict) for r in url_filter.filtered_urls(pages, pages.select("page_id", "bad")).collect()}
    assert {host for host, verdict in verdicts if verdict == "block"} == {"bad.co.uk"} and len(verdicts) == 26
    hosts = spark.createDataFrame([(h,) for h in ("a.b.co.uk", "co.uk", "uk", "x.y.com", "", "notco.uk")], "host string")
    found = {r.host: (r.suffix, r.domain) for r in url_filter.with_domains(hosts, ["co.uk"]).collect()}
    assert found == {"a.b.co.uk": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "uk": ("uk", "uk"), "x.y.com": ("com", "y.com"),
                     "": ("", ""), "notco.uk": ("uk", "notco.uk")}
