"""Operators that compare or combine documents: near duplicates, mixing, fingerprints and archives."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from adpulse.llm import fingerprints, mixing, near_duplicates, warc
from tests.llm import plain
from tests.llm.rows import ODD_TEXTS, documents, prose


def _altered(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


@pytest.fixture(scope="module")
def copies():
    """Single documents, exact copies, near copies just above and below the threshold, a chain, and odd texts."""
    texts = [prose(i, 30 + i) for i in range(40)] + [prose(100, 80)] * 60
    texts += [_altered(prose(101, 150), [k]) for k in range(0, 120, 2)]
    texts += [_altered(prose(102, 100), list(range(5, 5 + 9 * k, 9))) for k in range(8)]
    texts += [_altered(prose(103, 120), [10 * k, 10 * k + 4]) for k in range(10)]
    texts += [prose(7, 37).upper(), "one two three", "ONE two three", *ODD_TEXTS]
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent", "limit"), [(4, 80, near_duplicates.GROUP_LIMIT), (5, 80, 900), (5, 90, 5_000)])
def test_near_duplicates_equal_all_pairs(spark, copies, size, percent, limit):
    found = near_duplicates.near_duplicates(documents(spark, copies), size, percent, limit)
    expected = plain.duplicate_groups(copies, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert found.where("kept").count() == len({component for _, component in expected.values()})


def test_groups_stay_whole_whatever_becomes_of_the_join(spark):
    """Members are shuffled after the join by group: adaptive execution may split that join's partitions."""
    texts = ["a b c d", *(f"a b c d own{k}" for k in range(80))]
    members = spark.createDataFrame([(group, 100 * group + k, 5, text) for group in range(20) for k, text in enumerate(texts)],
                                    "group long, key long, weight long, payload string").repartition(8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        links = near_duplicates.link_groups(members, 80, lambda column: near_duplicates.shingles(column, 1))
        plan = links._jdf.queryExecution().executedPlan().toString()
        found = links.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" in plan[plan.index("MapInArrow"):plan.index("SortMergeJoin")]
    assert len(found) == 20 * 80 and len({key for link in found for key in link}) == 20 * 81


def test_near_duplicates_of_repeated_rows_and_none(spark):
    twice = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None)]
    found = near_duplicates.near_duplicates(documents(spark, twice)).where("doc_id is not null")
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found.collect()) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    # A copy without an id does not cut its set off from texts that are only alike.
    near = [(None, prose(1, 90)), (5, prose(1, 90)), (4, _altered(prose(1, 90), [40])), (None, _altered(prose(1, 90), [60]))]
    found = near_duplicates.near_duplicates(documents(spark, near)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, 4, False), (0, 4, False), (4, 4, True), (5, 4, False)]
    assert near_duplicates.near_duplicates(documents(spark, twice).where("false")).count() == 0


def test_mix_meets_its_targets(spark):
    sources = ["s1"] * 90 + ["s2"] * 8 + [None] * 5 + ["S"] * 40
    rows = [(i, source, prose(i, 1 + i % 30)) for i, source in enumerate(sources)]
    rows += [(900, "s1", None), (901, "none", ""), (5, "s1", prose(5, 6)), (5, "s1", prose(5, 6))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    result = mixing.mix(table).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, source, text in rows:
        sizes[source] += len(plain.WORD.findall(text or ""))
    by_size = {size: source for source, size in sizes.items()}
    for r in result:
        assert 0 <= r.taken <= 3 * r.size
        taken[by_size[r.source_size]] += r.taken
        target[by_size[r.source_size]] = r.target
    expected = plain.targets(dict(sizes))
    assert target == pytest.approx(expected)
    assert all(abs(taken[source] - expected[source]) < 1 for source in sizes)
    again = mixing.mix(table.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))
    assert mixing.mixed(table).columns == table.columns
    assert mixing.mix(table.where("false")).count() == 0


def test_repeated_rows_share_what_the_mix_takes(spark):
    rows = [(1, "a", prose(1, 10), 0)] * 300 + [(2, "b", prose(2, 10), 0)] * 7 + [(i, "c", prose(i, 10), 0) for i in range(10, 90)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, row_key int")
    words = defaultdict(int)
    for r in mixing.mixed(table).collect():
        words[r.source] += len(plain.WORD.findall(r.text))
    expected = plain.targets({"a": 3000, "b": 70, "c": 800})
    assert all(abs(words[source] - expected[source]) <= 10 for source in "abc")


def test_fingerprints_follow_passages(spark):
    passage = prose(1, 400)
    texts = [passage, f"{prose(2, 37)} {passage}", prose(3, 400), passage, *ODD_TEXTS]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    result = {r.doc_id: r for r in fingerprints.compare_with_next(documents(spark, rows)).collect()}
    assert [result[i].edited_sha256 for i, _ in rows] == plain.edited([text or "" for text in texts])
    assert [result[i].n_chars for i, _ in rows] == [len(text or "") for text in texts]
    assert result[100].fingerprint == result[97].fingerprint
    assert result[100].near_next > 0.7 and result[99].near_next < 0.1
    assert 0.2 < result[98].near_edited < 0.8
    assert fingerprints.compare_with_next(documents(spark, rows).where("false")).count() == 0


def test_archives_read_back(spark):
    trap = f"<p>{'x' * 2000}\r\n\r\n{warc.MARK}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{warc.MARK}</p>"
    pages = [(i, f"http://site/{i}", html) for i, html in enumerate(
        [trap, trap, "é" * 600, "é" * 600, "é" * 600, "short", "short", None, "", f"{warc.MARK}", prose(1, 3_000), f"a{warc.GAP}"])]
    pages += [(50, None, "ü" * 700), (50, "two\r\nlines", "ü" * 700)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archive(spark, warc.write_archive(table)).collect()
    last = {}
    for page_id, _, html in pages:
        if len((html or "").encode()) >= 1000:
            last[html] = page_id
    expected = [(i, len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest(),
                 *(("revisit", last[html]) if last.get(html, i) != i else ("response", None))) for i, _, html in pages]
    assert sorted((r.page_id, r.payload_bytes, r.digest, r.type, r.refers_to) for r in found) == sorted(expected)
    assert all(r.intact for r in found)
    assert warc.read_archive(spark, warc.write_archive(table.where("false"))).count() == 0


def test_archives_keep_headers_behind_long_addresses(spark):
    html = prose(1, 400)
    pages = [(1, f"http://site/{'a' * 9_000}", html), (2, f"http://site/{'b' * 3_900}", html), (3, "http://site/3", "short")]
    found = warc.read_archive(spark, warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string")))
    digest, short = hashlib.sha1(html.encode()).hexdigest(), hashlib.sha1(b"short").hexdigest()
    assert sorted(map(tuple, found.select("page_id", "type", "refers_to", "digest", "payload_bytes", "intact").collect())) == [
        (1, "revisit", 2, digest, len(html), True), (2, "response", None, digest, len(html), True),
        (3, "response", None, short, 5, True)]


def test_archives_with_false_records_of_any_size(spark):
    sizes = ["99999999999", "2147483647", "9" * 40, "1099511627776", "9223372036854775807", "0"]
    pages = [(i, "http://site", f"{prose(i, 300)}{warc.GAP}{warc.MARK}WARC-Type: response\r\nContent-Length: {size}\r\n\r\nabc")
             for i, size in enumerate(sizes)] + [(50, "http://site", prose(0, 300)), (51, "http://site", prose(0, 300))]
    folder = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = warc.read_archive(spark, folder).collect()
    assert sorted((r.page_id, r.digest, r.intact) for r in found) == [
        (i, hashlib.sha1(html.encode()).hexdigest(), True) for i, _, html in pages]
    heads = [r.value.split(warc.GAP)[0] for r in spark.read.text(folder, wholetext=True).selectExpr(
        f"explode(split(value, '{warc.MARK}')) as value").collect() if "WARC-Record-ID" in r.value]
    assert len(heads) == len(pages) and all("\r\nWARC-Date: 20" in head and "\r\nContent-Length: " in head for head in heads)
    assert sum("\r\nWARC-Profile: http" in head for head in heads) == 1
