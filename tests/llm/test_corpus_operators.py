"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from repolens.llm import (
    decontamination, jobs, line_templates, piece_encoding, quality, repeated_text, simhash, token_files, toxicity, warc, winnowing,
)
from repolens.session import scratch_path

DOCS = "doc_id long, text string, score string, starts string"  # two columns named like results
WORDS = "river stone lantern quiet harbour meadow copper winter signal garden thunder velvet marble orchard compass".split()


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: missing, empty, blank, long, repeated and in several scripts."""
    rng = random.Random(5)
    long = " ".join(rng.choice(WORDS) for _ in range(20_000))
    rows = [(1, None), (2, ""), (3, "  "), (4, long), (5, "Ünïcode  tabs\tand\nlines ▁ 日本語 🙂"), (6, "one two"), (6, "one two")]
    return _docs(spark, [*rows, (None, "a text without an id"), (7, "x" * 3000), (-8, "It's <|endoftext|> 12 o'clock.")])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_text_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice("aaab") for _ in range(rng.randint(0, 200)))) for i in range(120)] + [(500, "z" * 900), (501, None)]
    for length, gram in ((12, 5), (40, 16)):
        seen, expected = set(), {}
        for key, text in rows:
            data = (text or "").encode()
            gone = bytearray(len(data))
            for i in range(len(data) - length + 1):
                if data[i : i + length] in seen:
                    gone[i : i + length] = b"\1" * length
                seen.add(data[i : i + length])
            kept = bytes(b for b, g in zip(data, gone) if not g)
            expected[key] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
        got = repeated_text.remove_repeated_text(_docs(spark, rows), length, gram).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got} == expected


def test_repeated_rows_are_one_document_for_repeated_text(odd, empty):
    got = repeated_text.remove_repeated_text(odd).collect()
    assert len(got) == 10 and [r["n_removed"] for r in got if r["doc_id"] == 6] == [0, 0]
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_questions_with_other_names_and_numbers_are_found(spark, empty):
    ask = "when {0} walks along the river bank for {1} km each morning then how far does {0} walk in {2} days at that pace"
    items = spark.createDataFrame([(1, ask.format("Anna", 12, 5)), (2, None), (3, "short")], "item_id long, text string")
    mixed = ask.replace("does {0}", "does {3}")
    rows = [(1, "before " + ask.format("Bob", 20, 7) + " after"), (2, mixed.format("Bob", 20, 7, "Carl")), (3, None), (4, " ".join(WORDS * 9))]
    leaks = {r["doc_id"]: r for r in decontamination.find_leaks(_docs(spark, rows), items, min_share=0.9).collect()}
    assert set(leaks) == {1} and leaks[1]["slots"] == {"Anna": "Bob", "12": "20", "5": "7"}
    kept = decontamination.drop_leaks(_docs(spark, [*rows, (None, "")]), items, min_share=0.9)
    assert kept.columns == ["doc_id", "text", "score", "starts"] and kept.count() == 4
    assert decontamination.find_leaks(empty, items).count() == 0


def test_a_similar_sentence_does_not_hide_a_copy():
    ask = "when {0} walks along the river bank for {1} km each morning then how far does {0} walk in {2} days at that pace"
    item, opening = ask.format("Anna", 12, 5), "when Bob walks along the river bank for 9 km he rests."
    index, templates = decontamination.BenchmarkIndex([(1, item)], 8), decontamination.Templates()
    longer = item.replace("each morning", "each and every morning")
    for text, least in ((f"{opening} {item}", 1), (f"{item} {opening}", 1), (f"{opening} {longer}", 0.5)):
        ((item_id, share, slots),) = index.leaks(text.split(), templates(text.split()), 0.5)
        assert item_id == 1 and share >= least and slots == {"Anna": "Anna", "12": "12", "5": "5"}
    assert not list(index.leaks(opening.split(), templates(opening.split()), 0.5))


def test_items_without_a_usable_template_are_found_exactly(spark):
    texts = ["12 + 7 = 19", "Anna Bob Carl Dora Emil", "boiling point", "农夫有十二只羊，卖掉了五只，还剩几只？", "3 < 5"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(i, f"他问：{text}答案是七。" if i == 3 else f"it says {text}, as before") for i, text in enumerate(texts)]
    rows += [(10, "it says 13 + 7 = 20, as before"), (11, "Anna Bob Carl Dora Otto"), (12, "point boiling"), (13, "农夫有一只狗。"), (14, None)]
    got = decontamination.find_leaks(_docs(spark, rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in got) == [(i, i, 1.0) for i in range(5)]


def test_quality_and_toxicity_predict_held_out_labels(spark, data_root, odd, empty):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for job, label, least in ((jobs.quality_scores, "quality", 0.96), (jobs.toxicity_scores, "toxic", 0.96)):
        scored = job(spark, tables).where("held_out").join(labels, "doc_id")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    model = toxicity.ToxicityModel({"scum": 9.0}, -7.0)
    assert toxicity.score_toxicity(odd, model).count() == 10 and toxicity.score_toxicity(empty, model).count() == 0
    score, found = model.score("All is well. What scum! Good day.")
    assert score > 0.8 and [(o["start"], o["end"]) for o in found] == [(12, 23)]
    untaught = quality.train_quality(empty, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(odd, untaught).collect()} == {0.5}
    assert quality.keep_good(odd, untaught, 0.4).count() == 10


def test_pieces_match_the_library_and_cover_the_source(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_encoding.encode_documents(odd, path).join(odd.dropDuplicates(["doc_id"]), "doc_id").select("ids", "text").collect():
        assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
    row = piece_encoding.encode_documents(odd.where("doc_id = 5"), path).first()
    text = odd.where("doc_id = 5").first()["text"].encode()
    assert b"".join(text[a:b] for a, b in zip(row["starts"], row["ends"])) == text
    assert piece_encoding.encoding_digests(empty, path).count() == 0


def test_the_pipeline_keeps_the_source_bytes_of_every_piece(spark):
    text = "Zwei  Wörter – und 漢字"
    row = corpus_pipeline.encode_texts(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), "").first()
    data = text.encode()
    assert row.n_tokens == len(row.ids) == len(row.starts) == len(row.ends)
    assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data


def test_normalisation_matches_the_library():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", remove_extra_whitespaces=True, add_dummy_prefix=True, escape_whitespaces=True)
    proto = piece_encoding.sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(rules.serialized_model_proto())
    normalize = piece_encoding.Normalizer(proto.normalizer_spec)
    for text in ("", "  ", " ﬁne  Ａ ① ", "½ é 가", "a\tb"):
        assert normalize(text)[0].decode() == rules.normalize(text)


def test_fingerprints_share_a_hash_for_every_long_common_run(spark, odd, empty):
    rng = random.Random(2)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    common = fresh(winnowing.GRAM + winnowing.WINDOW - 1)
    rows = spark.createDataFrame([(f"{fresh(i)} {common} {fresh(30 - i)}", f"{fresh(7)} {common}") for i in range(30)], "a string, b string")
    marks = rows.select(winnowing.fingerprint(F.col("a")).alias("a"), winnowing.fingerprint(F.col("b")).alias("b"))
    assert marks.select(F.min(winnowing.likeness(F.col("a"), F.col("b")))).first()[0] > 0
    own = odd.select("text", winnowing.fingerprint(F.col("text")).alias("m")).collect()
    assert [len(r["m"]) for r in own if not (r["text"] or "").strip()] == [0, 0, 0]
    assert empty.select(winnowing.fingerprint(F.col("text"))).count() == 0


def test_lines_with_variable_fields_recur(spark, odd, empty):
    names = [f"writer{chr(97 + i)}" for i in range(12)]
    rows = [(i, f"{' '.join(random.Random(i).sample(WORDS, 9))}\nPosted in the news by {n} on day {i}\nAll rights reserved here.") for i, n in enumerate(names)]
    got = {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_recurring_lines(_docs(spark, rows)).collect()}
    assert len(got[0]) == 3 and all(got[i] == [rows[i][1].split("\n")[0]] for i in range(1, 12))
    same = line_templates.drop_recurring_lines(odd)
    assert same.columns == odd.columns and sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_frequent_field_values_do_not_split_a_template(spark):
    for size in (60, 600):  # each name and place is in 6 or 60 documents, each pair of them in at most 6
        rows = [(i, f"Posted in news by {WORDS[i % 10]} from {WORDS[i // 10 % 10]} for all our readers") for i in range(size)]
        got = line_templates.drop_recurring_lines(_docs(spark, rows)).where("text != ''").collect()
        assert [r["doc_id"] for r in got] == [0]


def test_a_dominant_field_value_supports_its_template(spark):
    rows = [(i, f"Posted in news by {'admin' if i < 30 else WORDS[i - 30]} for all our readers") for i in range(35)]
    # One document with many lines of one kind is not many documents.
    rows += [(100, "\n".join(f"Add a spoon of {word} to the bowl" for word in WORDS)), (101, "Add a spoon of sugar to the bowl")]
    got = line_templates.drop_recurring_lines(_docs(spark, rows)).where("text != ''").collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == [rows[0], *rows[-2:]]


def test_tables_of_numbers_stay_and_short_lines_go(spark):
    rng = random.Random(9)
    rows = [
        (i, "\n".join([*(" ".join(str(rng.randint(1, 40)) for _ in range(6)) + f" {i} EUR" for _ in range(8)), "}", "", "Read more", "版权所有", "Home\tNews"]))
        for i in range(40)
    ]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(_docs(spark, rows)).collect()}
    assert got == {i: text if i == 0 else text.rsplit("\n", 3)[0] for i, text in rows}


def test_long_passages_go_from_the_second_document_on(spark):
    long, short = (" ".join(random.Random(7).choices(WORDS, k=k)) for k in (51, 50))
    rows = [(i, f"{WORDS[i]} opens\n{long}\n{short}\n{long} {i}\n{f'{i} ' * 60}") for i in range(3)]
    got = {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_recurring_lines(_docs(spark, rows)).collect()}
    expected = {i: text.split("\n") for i, text in rows}
    assert got == {i: [line for line in lines if i == 0 or line != long] for i, lines in expected.items()}


def test_archives_round_trip_for_every_range_size(spark):
    rows = [(1, "u", "x" * 500), (2, "v", "x" * 500), (-3, None, None), (None, "a", "b"), (5, "é f", "\x1f\x8b\x08" * 60), (6, "s", "short"), (7, "s", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, scratch_path(spark, "test-archives"))
    # One of the three characters repeated in page 5 takes two bytes.
    expected = {(1, None, 500), (2, 1, 500), (-3, None, 0), (5, None, 240), (6, None, 5), (7, None, 5)}
    for size in (11, 150, 1 << 20):
        got = warc.read_archives(manifest, size).collect()
        assert len(got) == 6 and {(r["page_id"], r["refers_to"], r["payload_bytes"]) for r in got} == expected
        assert all(hashlib.sha256(r["payload"]).hexdigest() == r["payload_digest"] for r in got if r["record_type"] == "response")
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch_path(spark, "test-archives"))).count() == 0


def test_token_files_match_the_library(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    manifest = token_files.write_token_files(odd.where("doc_id != 6"), path, scratch_path(spark, "test-tokens"), end_id=2)
    found = {r["doc_id"]: r for r in token_files.token_checksums(manifest).collect()}
    texts = {r["doc_id"]: r["text"] for r in odd.where("doc_id != 6").collect()}
    for key in sorted(texts):
        ids = [*library.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert (found[key]["start"], found[key]["n_tokens"]) == (start, len(ids))
        assert found[key]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    some = token_files.read_token_files(manifest, [5]).collect()
    assert [(r["doc_id"], r["start"]) for r in some] == [(5, found[5]["start"])]
    assert token_files.token_checksums(token_files.write_token_files(empty, path, scratch_path(spark, "test-tokens"))).count() == 0


def test_simhash_groups_match_brute_force(spark, odd, empty):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        words = [rng.choice(WORDS) for _ in range(400)]
        for j in range(3):
            words[rng.randrange(400)] = f"edit{j}"
            rows.append((i * 3 + j, " ".join(words)))
    marks = {key: simhash.fingerprint(text) for key, text in rows}
    group = {key: key for key in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[group[a]] for a in group):
            break
    got = simhash.near_duplicate_groups(_docs(spark, rows)).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {k: (marks[k], group[k]) for k in marks}
    groups = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(odd).collect()]
    assert len(groups) == 10 and {g for k, g in groups if k in (1, 2, 3)} == {1}
    assert simhash.keep_one_per_group(empty).count() == 0
