"""Operators on training text against brute force, the tokenizer libraries, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import bpe, fingerprints, fixity, jaccard, language, neighbours, packing, quality, substrings, token_counts

LONG = " ".join(f"word{i % 700}" for i in range(9000))
TEXTS = [
    None, "", " ", "\n\t ", "a", "two words", "Don't  stop,\n\nplease! ", "<|endoftext|> inside <|endoftext|>", "été à la plage !", "日本語 テスト", "x" * 3000,
    LONG, LONG, LONG.replace("word5 ", "changed "), "THE cat sat on the mat and looked at me", "the cat sat on the mat and looked at me", "\x1c odd \x85 spaces here",
    *(" ".join(f"w{(i * 7 + j) % 90}" for j in range(60)) for i in range(6)),
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column that bears the name of a result column."""
    return spark.createDataFrame([(3 * i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_token_counts_equal_the_library(docs, nothing):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for row in token_counts.token_counts(docs, vocabulary("byte_bpe_50k.json"), limit=50).collect():
        text = TEXTS[row.doc_id // 3] or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count(text), count(text) > 50)
        beginning = text.encode()[: row.fitting_bytes].decode()
        assert count(beginning) <= 50
        assert beginning == text or count(text[: len(beginning) + 1]) > 50
    assert token_counts.token_counts(nothing, vocabulary("byte_bpe_50k.json")).count() == 0


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, nothing):
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken"))
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(TEXTS[row.doc_id // 3] or "")
    for row in bpe.decode_ids(encoded, vocabulary("byte_bpe_50k.tiktoken")).collect():
        assert bytes(row.bytes).decode() == (TEXTS[row.doc_id // 3] or "")
    assert bpe.round_trip_digests(nothing, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_packing_places_every_token_once_without_gaps(docs, nothing):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=512).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        at = 0
        for row in sorted(pieces[3 * i], key=lambda r: r.start):
            own = np.array(ids[at : at + row.length], dtype="<u4")
            assert (row.start, row.ids_crc32, row.doc_tokens) == (at, zlib.crc32(own.tobytes()), len(ids))
            at += row.length
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for row in sorted(placed, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 512
    assert packing.pack_documents(nothing, vocabulary("word_bpe_49k.json")).count() == 0


def test_repeated_passages_equal_brute_force(docs, nothing):
    summary, changed = substrings.repeated_passages(docs, least=20)
    kept = {r.doc_id: (r.n_removed, r.kept_sha256) for r in changed.collect()}
    totals = {r.doc_id: (r.n_words, r.words_sha256) for r in summary.collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                removed.update(range(start, start + 20))
            seen.add(window)
        digest = hashlib.sha256(b" ".join(w for j, w in enumerate(words) if j not in removed)).hexdigest()
        assert totals[3 * i][0] == len(words)
        assert kept.get(3 * i, (0, totals[3 * i][1])) == (len(removed), digest)
    assert substrings.repeated_passages(nothing)[0].count() == 0


def test_a_repeated_row_is_no_repeated_passage(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(1, text), (1, text), (2, "short"), (3, text), (None, text)], "doc_id long, text string").repartition(2)
    summary, changed = substrings.repeated_passages(rows)
    assert sorted((r.doc_id or 0, r.n_words) for r in summary.collect()) == [(0, 50), (1, 50), (2, 1), (3, 50)]
    assert [(r.doc_id, r.n_removed) for r in changed.collect()] == [(3, 50)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(docs, nothing):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs).collect()}
    assert got == {3 * i: (len(s), 3 * group[i]) for i, s in enumerate(sets)}
    assert jaccard.near_duplicate_groups(nothing).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24))
    vectors = np.repeat(base, 4, axis=0) + rng.normal(size=(160, 24)) * 0.12
    vectors[5] = vectors[4]
    rows = [(i, v.tolist(), i % 2 if i < 80 else 7) for i, v in enumerate(vectors)]
    rows += [(200, None, 7), (201, [0.0] * 24, 7), (202, [float("nan")] * 24, 7), (203, [None] * 24, 7), (204, vectors[90].tolist(), None), (205, [], 7)]
    got = {r.vec_id: r for r in neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:160]])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    found, wanted = sum(got[i].n_links for i in range(160)), int(links.sum()) - 160
    assert wanted * 0.9 <= found <= wanted
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))


def test_fingerprints_of_edited_texts(docs, nothing):
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (got[3 * i].n_chars, got[3 * i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[3 * i].near_edited <= 1
    assert got[33].fingerprint == got[36].fingerprint
    assert fingerprints.compare_edited(nothing).count() == 0


def test_near_copies_that_fill_much_of_the_table_stay_alike(spark):
    words = lambda seed, n: [f"t{x}" for x in np.random.default_rng(seed).integers(0, 400, n)]
    common = words(0, 120)
    copies = [(1000 + i, " ".join([*common[: 3 * i], f"own{i}", *common[3 * i + 1 :]])) for i in range(30)]
    others = [(i, " ".join(words(i + 1, 60))) for i in range(60)]
    rows = fingerprints.compare_edited(spark.createDataFrame(copies + others, "doc_id long, text string")).collect()
    assert min(r.near_next for r in rows if 1000 <= r.doc_id < 1029) > 0.5
    assert np.mean([r.near_next for r in rows if r.doc_id < 59]) < 0.2


def test_audit_finds_every_damaged_record(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://example.org").alias("url"), F.when(F.col("id") != 9, F.concat(F.lit("page "), "id")).alias("html"))
    records = fixity.archive_records(pages)
    replica = records.where("record_id <> 70").withColumn("record", F.when(F.col("record_id").isin(9, 2999), F.lit("?")).otherwise(F.col("record"))).union(records.where("record_id = 5").withColumn("record_id", F.lit(9000)))
    assert {(r.record_id, r.problem) for r in fixity.audit_replicas(records, replica).collect()} == {(9, "changed"), (70, "missing"), (2999, "changed"), (9000, "added")}
    assert fixity.audit_replicas(records, records).count() == 0
    assert fixity.audit_replicas(records.where("false"), records.where("false")).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(~held_out)))
    rows = scored.join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id").select("score", "quality").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.95


def test_language_by_text_and_declaration(spark, data_root, docs, nothing):
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(known, per_language=50)
    as_input = lambda df, declared: df.select("doc_id", "text", declared.alias("declared"), F.lit("h").alias("host"), F.lit("org").alias("suffix"))
    rows = language.identify_languages(as_input(known, F.lit(None).cast("string")), model).join(known.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.97
    odd = {r.doc_id: r for r in language.identify_languages(as_input(docs, F.lit("en")), model).collect()}
    assert not any(odd[i].accepted for i in (0, 3, 6, 9))
    assert language.identify_languages(as_input(nothing, F.lit("en")), model).count() == 0


def test_texts_in_no_known_language_are_other(spark, data_root):
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(known)
    letters = np.random.default_rng(5).integers(97, 123, (60, 6), dtype=np.uint8)
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах", "人人生而自由，在尊严和权利上一律平等。", "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", " ".join(bytes(w).decode() for w in letters)]
    texts = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(foreign)], "doc_id long, text string").union(known.select("doc_id", "text"))
    rows = language.identify_languages(texts.select("doc_id", "text", F.lit("en").alias("declared"), F.lit("h").alias("host"), F.lit("").alias("suffix")), model).collect()
    assert {(r.doc_id, r.language, r.accepted) for r in rows if r.doc_id < 0} == {(-1 - i, "other", False) for i in range(len(foreign))}
    assert not any(r.language == "other" for r in rows if r.doc_id >= 0)


def test_windows_of_copied_stretches_are_not_compared_one_by_one():
    text = " ".join(f"w{i}" for i in range(60))
    (row,) = substrings.packed_texts(iter([pa.RecordBatch.from_pydict({"doc_id": [3], "text": [text]})]))
    (anchors,) = substrings.anchors_of(20)(iter([pa.RecordBatch.from_pydict({"doc_id": [3], "text": [text]})]))
    repeated = anchors.column(3)
    (found,) = substrings.suspect_stretches(20)(iter([pa.RecordBatch.from_arrays([*row.columns, repeated], ["doc_id", "packed", "repeated"])]))
    starts, sizes = found.column(1).to_pylist(), found.column(2).to_pylist()
    assert len(starts) < 15 and [i for a, n in zip(starts, sizes, strict=True) for i in range(a, a + n)] == list(range(41))
    places = lambda values: pa.array([values], pa.list_(pa.int32()))
    marked = pa.RecordBatch.from_arrays([*row.columns, repeated, places(starts[1:]), places(sizes[1:])], ["doc_id", "packed", "repeated", "starts", "sizes"])
    (left,) = substrings.remaining_windows(20)(iter([marked]))
    assert left.column(1).to_pylist() == list(range(sizes[0]))


def test_remembered_chunks_stay_few():
    from clickflow.llm.words import find_words

    memory = bpe.ChunkMemory(lambda chunks: (np.arange(len(chunks), dtype=np.int32), np.ones(len(chunks), dtype=np.int64)))
    for i in range(6):
        data = np.frombuffer(" ".join(map(str, range(i * 100_000, (i + 1) * 100_000))).encode(), dtype=np.uint8)
        numbers, _ = memory.numbers(find_words(data, np.array([0, len(data)])))
        assert len(numbers) == 100_000 and len(memory.keys) <= 400_000
