"""Operators that work on one text at a time, against plain versions and the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import personal_data, pieces, quality, token_files
from tests.llm import plain
from tests.llm.rows import ODD_TEXTS, documents, prose

# Addresses and numbers here are made up for the test.
PERSONAL = [
    "mail ann.b+c@mail.example.com, or x@y", "a@b.c.@d.e f@@g.h", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.020.030.040",
    "4111 1111 1111 1111 pays, 4111-1111-1111-1112 not", "+1 (555) 010-9999 (x) +123 +49 30 1234567)",
    "4111111111111111+15550109999@host.example", "é 😀 10.0.0.1 é a@b.cd", "5" * 30_000, "7 " * 5_000 + "a@b.c",
]


def _with_id(texts):
    return [(i, text) for i, text in enumerate(texts)]


def test_personal_data_of_fixed_form(spark):
    rows = _with_id([*PERSONAL, *ODD_TEXTS, PERSONAL[0]])
    found = personal_data.personal_data(documents(spark, rows)).select(
        "doc_id", personal_data.written(F.col("base")).alias("base"))
    assert dict(map(tuple, found.collect())) == {i: plain.written(plain.fixed_forms(text)) for i, text in rows}


def test_identifiers_learnt_from_their_context(spark):
    known = [(i, f"{prose(i, 5)} reach our office under +1 (555) 010-{1000 + i} soon") for i in range(12)]
    unseen = [(50, "ask the office under 555-0199-77, please"), (51, "in all they sold 5550199 pieces")]
    marked = personal_data.personal_data(documents(spark, known + unseen))
    spans = dict(map(tuple, marked.select("doc_id", personal_data.written(F.col("spans"))).collect()))
    assert spans[50] == "phone:21:32" and spans[51] == ""
    texts = documents(spark, known + unseen).select("doc_id", "text").join(marked, "doc_id")
    redacted = dict(map(tuple, texts.select("doc_id", personal_data.redact(F.col("text"), F.col("spans"))).collect()))
    assert redacted[50] == "ask the office under <phone>, please"
    assert redacted[3].endswith("office under <phone> soon")


def _marked(spark, texts):
    """What is marked in each text as kind and place; the numbers in these texts are made up for the test."""
    found = personal_data.personal_data(documents(spark, _with_id(texts)))
    spans = dict(map(tuple, found.select("doc_id", personal_data.written(F.col("spans"))).collect()))
    return [spans[i] for i in range(len(texts))]


KNOWN = [f"{prose(i, 5)} reach our office under +1 (555) 010-{1000 + i} soon" for i in range(12)]


def test_identifiers_of_which_a_third_are_unseen(spark):
    unseen = [f"the office under 555-0199-{i}" for i in range(10, 16)]
    dates = [f"see the office under 2024-01-{i}" for i in range(10, 12)]
    assert _marked(spark, KNOWN + unseen + dates)[12:] == ["phone:17:28"] * 6 + [""] * 2
    # Where dates are as frequent as identifiers, a context says nothing.
    dates = [f"see the office under 2024-01-{i}" for i in range(10, 22)]
    assert _marked(spark, KNOWN + unseen + dates)[12:] == [""] * 18


def test_plain_numbers_after_learnt_words_are_no_identifiers(spark):
    amounts = [f"the office under {400_037 + 7_919 * i} square metres" for i in range(50)]
    assert _marked(spark, KNOWN + amounts)[12:] == [""] * 50
    # The same number after two kinds of learnt words is one.
    desks = [f"the desk at +1 (555) 010-{2000 + i}" for i in range(12)]
    twice = ["the office under 5550199", "the desk at 5550199", "they sold 5550199 pieces", "the office under 400037 square metres"]
    assert _marked(spark, KNOWN + desks + twice)[24:] == ["phone:17:24", "phone:12:19", "phone:10:17", ""]


def test_identifiers_behind_others_and_at_the_start(spark):
    texts = ["the office under 555-0199-77 soon", "the office under 555-0199-78 soon",
             "the office under 555-0199-77 or 555-0199-78", "room 12 phone 555-0199-77", "555-0199-77", "phone 555-0199-78"]
    assert _marked(spark, KNOWN + texts)[12:] == [
        "phone:17:28", "phone:17:28", "phone:17:28,phone:32:43", "phone:14:25", "phone:0:11", "phone:6:17"]
    # A number before another is part of its context, whichever it is.
    pairs = [f"lines +1 (555) 010-{i} or +1 (555) 011-{i}" for i in range(1000, 1008)]
    assert _marked(spark, [*pairs, "rooms 12 or 555-0199-79"])[8] == "phone:12:23"


def test_identifiers_written_in_groups(spark):
    texts = ["the office under 030 1234 5678, please", "the office under (030) 1234-5679", "the office under 030 / 1234 5670.",
             "phone (030 1234 5678)", "they sold 030 1234 9999"]
    assert _marked(spark, KNOWN + texts)[12:] == ["phone:17:30", "phone:17:32", "phone:17:32", "phone:7:20", ""]


def test_identifiers_learnt_over_many_turns(spark):
    places = ["office under", "desk at", "hall by", "shop on", "barn near", "mill past"]
    chain = [f"the {place} 555-01{turn + step}-{i}" for turn, place in enumerate(places) for step in (0, 1) for i in range(10, 14)]
    assert all(_marked(spark, KNOWN + chain))


def test_quality_measures_and_policies(spark):
    line = prose(3, 12)
    rows = _with_id([prose(1, 60), "\n".join([line] * 9), "# | $ " * 30, prose(2, 60).upper(), prose(4, 19), *ODD_TEXTS])
    ledger = quality.ledger(documents(spark, rows))
    got = {r.doc_id: r for r in ledger.withColumn("passed", quality.passes("v1")).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.quality(text), i
    assert [got[i].passed for i in range(5)] == [True, False, False, False, False]
    rules = {r.rule: (r.failed, r.only_this) for r in quality.ablation(ledger, "v1").collect()}
    assert rules["too_short"][0] == sum(plain.quality(text)[0] < 20 for _, text in rows)
    assert all(only <= failed for failed, only in rules.values())


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = _with_id([prose(1, 200), prose(2, 50, "cc"), "The  quick\nbrown fox's 1234.50 <s> jump", *ODD_TEXTS])
    encoded = pieces.encode(documents(spark, rows), model)
    got = {r.doc_id: r for r in encoded.collect()}
    for i, text in rows:
        assert got[i].pieces == library.encode(text or ""), i
        assert got[i].intact == ("▁" not in (text or ""))
    back = dict(map(tuple, pieces.decode(encoded, model).collect()))
    assert all(back[i] == (text or "").replace("▁", " ") for i, text in rows)


@pytest.mark.parametrize("length", [8, 2048])
def test_token_files_hold_what_the_library_gives(spark, length):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [prose(1, 900), "It's <|endoftext|> 42% <|ENDOFTEXT|> İ", prose(2, 40, "cc"), *ODD_TEXTS]
    rows = [(i * 3 - 5, text) for i, text in enumerate(texts)]
    files = token_files.write_tokens(documents(spark, rows), path, 2, length=length)
    expected, start, every = [], 0, []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        every += ids
    assert sorted(map(tuple, token_files.read_documents(files).collect())) == expected
    stored = [ids[real] for r in files.orderBy("number").collect() for ids, real in token_files.sequences(r.path)]
    assert np.concatenate(stored).tolist() == every


def test_tokenizers_do_not_share_what_they_remember(spark, tmp_path):
    import json

    from tokenizers import Tokenizer

    own = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(own, encoding="utf-8") as file:
        definition = json.load(file)
    # Made up for the test: the same tokenizer with the ids of two letters exchanged, and one that splits only at spaces.
    vocabulary = definition["model"]["vocab"]
    vocabulary["a"], vocabulary["e"] = vocabulary["e"], vocabulary["a"]
    (tmp_path / "swapped.json").write_text(json.dumps(definition))
    definition["pre_tokenizer"] = {"type": "WhitespaceSplit"}
    (tmp_path / "spaces.json").write_text(json.dumps(definition))
    texts = ["a e aa, e'e", "it's 'sample ('s a.'s 5's 12a,b", "é.—a e\u0301=\u0338x", "a<|endoftext|>e", prose(1, 90)]
    for path in (own, str(tmp_path / "swapped.json"), own, str(tmp_path / "spaces.json"), own):
        library = Tokenizer.from_file(path)
        files = token_files.write_tokens(documents(spark, _with_id(texts)), path, 2)
        stored = [ids[real] for r in files.orderBy("number").collect() for ids, real in token_files.sequences(r.path)]
        assert np.concatenate(stored).tolist() == [
            i for text in texts for i in [*library.encode(text, add_special_tokens=False).ids, 2]]


def test_tables_without_rows(spark):
    empty = documents(spark, [(1, "x")]).where("false")
    assert personal_data.personal_data(empty).count() == 0
    assert quality.ledger(empty).count() == 0
    assert pieces.encode(empty, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    files = token_files.write_tokens(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_files.read_documents(files).count() == 0
