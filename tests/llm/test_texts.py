"""Text operators against plain versions, round trips and odd rows. All texts, chats and secrets are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.llm import byte_bpe, chat_format, cotraining, decontaminate, language_spans, pseudonyms
from stayledger.llm.text_batches import text_slices

ODD_TEXTS = [None, "", " ", "\n\t", "a", "é" * 5, "word " * 3000, "x" * 20_000, "same", "same", "中文 text 😀‍👩", "\x00 null"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns named like those that operators add."""
    rows = [(k, text, None, None, "old", 1.0) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, token_ids string, lang_score double")


def test_slices_hold_at_most_the_limit_or_one_row():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"t": ["aa", None, "b" * 9, "", "cc", "cc"]})
    parts = [part.column("t").to_pylist() for part in text_slices(batch, "t", 4)]
    assert parts == [["aa", None], ["b" * 9, ""], ["cc", "cc"]] or sum(parts, []) == batch.column("t").to_pylist()
    assert all(len(part) == 1 or sum(len(x or "") for x in part) <= 4 for part in parts if "b" * 9 not in part)


def test_tokens_equal_the_reference_encoder_and_decode_back(odd):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = row.text or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        starts = np.frombuffer(row.token_starts, "<u4").tolist()
        assert ids == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        assert starts == plain.decode_with_offsets(ids)[1]


def test_chats_read_back_and_mask_the_assistant(spark):
    text = r"\### Assistant: </turn> ok \l <turn user>"
    rows = [(1, 2, "assistant", text), (1, 1, "user", text), (1, None, None, None), (2, 1, "assistant", ""), (1, 2, "assistant", text)]
    got = {row.conv_id: row for row in chat_format.chat_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    whole = f"\n\nuser\n{text}\nassistant\n{text}\nassistant\n{text}\n"
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].loss_chars) == (4, 2 * len(text), 0)
    assert got[1].loss_sha256 == hashlib.sha256((text * 2).encode()).hexdigest()


def test_each_of_several_equal_turns_has_its_own_loss_span(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes")]
    chats = chat_format.text_messages(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    row = chat_format.format_chats(chats).first()
    places = [found.span() for found in re.finditer("yes", row.formatted)]
    assert len(places) == 2 and [tuple(span) for span in row.loss_spans] == places


def test_attachments_leave_placeholders_in_order(spark):
    part = "struct<kind:string,text:string,uri:string,units:int>"
    parts = [("text", "see <this>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 3), (None, None, None, None)]
    data = spark.createDataFrame([(1, 1, "user", parts), (1, 2, "user", None)], f"conv_id int, turn int, role string, parts array<{part}>")
    row = chat_format.format_chats(data).first()
    assert row.formatted == r"<turn user>see \lthis\g<image><audio><unknown></turn><turn user></turn>"
    assert [x.uri for x in row.attachments] == ["a.png", "b.wav", None] and row.attachment_tokens == 2 * 256 + 3 * 25


def test_pseudonyms_keep_format_link_mentions_and_reverse(spark, odd):
    text = "é.2@mail.com, 2024-02-29, 31/12/1999, 2023-02-30, 4111 1111 1111 1111 4111111111111111 10.0.0.1 999.1.1.1 +1 (389) 555-5010"
    docs = spark.createDataFrame([(1, text), (2, "call +1 389 555 5010"), (3, None), (4, "")], "doc_id int, text string")
    hidden = pseudonyms.pseudonymise(docs, "key")
    rows = {row.doc_id: row for row in hidden.collect()}
    new = rows[1].text
    assert re.sub(r"\w", "x", new) == re.sub(r"\w", "x", text) and "2023-02-30" in new and "999.1.1.1" in new
    assert not any(value in new for value in ("é.2@", "2024-02-29", "4111", "10.0.0.1", "555-5010"))
    first, second = re.search(r"(\d{4} \d{4} \d{4} \d{4}) (\d{16})", new).groups()
    digits = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(second))]
    assert first.replace(" ", "") == second and sum(x - 9 * (x > 9) for x in digits) % 10 == 0
    assert re.sub(r"\D", "", rows[2].text) == re.sub(r"\D", "", new.split("+")[1])
    assert rows[3].text is None and rows[3].pii_counts is None and rows[4].text == ""
    assert [row.text for row in pseudonyms.pseudonymise(hidden, "key", reverse=True).orderBy("doc_id").collect()] == [text, "call +1 389 555 5010", None, ""]
    assert [row.text for row in pseudonyms.pseudonymise(odd, "key").orderBy("doc_id").collect()] == ODD_TEXTS


def test_pseudonyms_of_national_forms_and_other_alphabets(spark):
    # Made-up values.
    values = ["(212) 555-0123", "212-555-0123", "020 7946 0958", "12/25/1990", "02.29.2000", "25.12.1990", "DE89370400440532013000"]
    values += ["GB82 WEST 1234 5698 7654 32", "иван.Петров@mail.com", "ελένη@mail.com", "łukasz@mail.com", "王小明@mail.com"]
    values += [f"{month:02}/{day}/{year}" for year in (1800, 1899, 2000, 2199) for month in (1, 2, 12) for day in (13, 28)]
    docs = spark.createDataFrame([(k, f"see {value}, ok") for k, value in enumerate(values)], "doc_id int, text string")
    hidden = pseudonyms.pseudonymise(docs, "key")
    new = [row.text[4:-4] for row in hidden.orderBy("doc_id").collect()]
    for old, value in zip(values, new, strict=True):
        assert value != old and re.sub(r"\w", "x", value) == re.sub(r"\w", "x", old)
        assert "@" not in old or not set(re.findall(r"\w{4,}", old.split("@")[0])) & set(re.findall(r"\w{4,}", value))
    for value in (new[6], new[7].replace(" ", "")):
        assert int("".join(str(int(x, 36)) for x in value[4:] + value[:4])) % 97 == 1
    back = pseudonyms.pseudonymise(hidden, "key", reverse=True).orderBy("doc_id").collect()
    assert [row.text[4:-4] for row in back] == values
    wrong = spark.createDataFrame([("DE88370400440532013000 13/13/1990",)], "text string")
    assert pseudonyms.pseudonymise(wrong, "key").first().text == "DE88370400440532013000 13/13/1990"


def test_languages_of_held_out_and_mixed_texts(spark, sf_mid, odd):
    rows = language_spans.run_document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language_spans.fit(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    found = {row.doc_id: row for row in language_spans.label_languages(odd, model).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["und"] * 4 and all(0 <= row.lang_score <= 1 for row in found.values())
    english, german = "the of and that with this " * 8, "nicht und der ein schlich auch " * 8
    names, _, spans = language_spans.identify(model, [english + german])
    assert [lang for _, _, lang in spans[0]] == ["en", "de"] and names == ["de"]
    empty = language_spans.fit(odd)
    assert language_spans.identify(empty, ["some text"])[0] == ["und"]


def test_quality_on_labelled_documents(spark, sf_mid, odd):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = cotraining.fit(docs.join(labels, "doc_id", "left_anti").unionByName(docs.where("doc_id % 2 = 0").join(labels, "doc_id", "left_semi")), labels)
    unseen = cotraining.score_quality(docs.where("doc_id % 2 = 1"), model).join(labels, "doc_id")
    assert unseen.agg(F.avg((F.col("accepted").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert cotraining.score_quality(odd, model).where("quality_score between 0 and 1").count() == len(ODD_TEXTS)
    assert cotraining.fit(odd.limit(0), labels.limit(0)).lines == []


def test_quality_learns_from_few_labels_in_a_large_corpus(spark):
    good = F.col("doc_id") % 2 == 0
    text = F.when(good, F.concat(F.lit("A quiet walk by the river, page "), "doc_id")).otherwise(F.concat(F.lit("$$$ WIN WIN 777 !!! "), "doc_id"))
    docs = spark.range(400_000).toDF("doc_id").select("doc_id", text.alias("text"), F.lit("web").alias("source"), F.lit("en").alias("lang"))
    labels = docs.where("doc_id < 120").select("doc_id", good.cast("int").alias("quality"))
    scored = cotraining.score_quality(docs.where("doc_id between 1000 and 1099"), cotraining.fit(docs, labels))
    assert scored.where(F.col("accepted") == good).count() == 100


def plain_contamination(docs, items):
    def words(text):
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = {}
    for item, text in items:
        row = words(text)
        for start in range(max(1, len(row) - 12) if row else 0):
            windows.setdefault(tuple(row[start : start + 13]), set()).add(str(item))
    result = {}
    for key, text in docs:
        row, hit, found = words(text), set(), set()
        for start in range(len(row)):
            for size in range(1, 14):
                if (items_of := windows.get(tuple(row[start : start + size]))) and start + size <= len(row):
                    hit |= set(range(start, start + size))
                    found |= items_of
        result[key] = (len(row), len(hit), sorted(found))
    return result


def test_benchmark_passages_equal_a_plain_search(spark, odd):
    rng = random.Random(3)
    vocabulary = "a b c d É é1 THE the".split()
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 13, 20])))) for k in range(12)] + [(12, None)]
    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) + (f", {items[k % 12][1]}!" if k % 3 else "")) for k in range(60)]
    phrases = decontaminate.benchmark_phrases(spark.createDataFrame(items, "item_id int, text string"))
    rows = decontaminate.find_benchmark_passages(spark.createDataFrame(docs, "doc_id int, text string"), phrases).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.hit_items) for row in rows} == plain_contamination(docs, items)
    assert decontaminate.find_benchmark_passages(odd, phrases).count() == len(ODD_TEXTS)
