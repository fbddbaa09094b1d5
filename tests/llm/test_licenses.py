import random

from plover.llm.decontamination import WORD
from plover.llm.licenses import NOTICES, PHRASES, document_licenses_job, license_scan


def plain_places(text):
    words = [w.decode() for w in WORD.findall((text or "").encode().lower())]
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_agree_with_plain_search(spark, tmp_path):
    rng = random.Random(6)
    pieces = ["GNU General", "Public License", "gnu", "general", "public", "license", "Apache", "CC-BY", "cc", "by", "MIT", "é", "the", "\n", "."]
    texts = [None, "", "mit", "!", "MIT License", *[" ".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(150)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_licenses_job(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, places = plain_places(text)
        starts = [p for p, _ in places] or [None]
        assert (rows[i].n_words, rows[i].n_base) == (n_words, len(places))
        assert (rows[i].first_word, rows[i].last_word) == (starts[0], starts[-1])
        assert rows[i].base_labels == ",".join(sorted({x for _, x in places}))
        assert rows[i].score == (1.0 if places else 0.0)


def test_changed_notices_are_found(spark, tmp_path):
    notice = next(t for t, label in NOTICES.items() if label == "bsd")
    changed = notice.replace("binary forms", "binary object forms")
    rows = [(1, f"Note: {notice}."), (2, f"Note: {changed}."), (3, " ".join(notice.split()[:7])), (3, "copy"), (None, "cc by")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.labels, r.n_base) for r in document_licenses_job(spark, str(tmp_path)).collect()}
    assert found == {1: ("bsd", 0), 2: ("bsd", 0), 3: ("", 0), None: ("cc-by", 1)}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_licenses_job(spark, f"{tmp_path}/none").count() == 0


def test_every_row_is_a_document(spark, tmp_path):
    rows = [(None, "cc by"), (None, "two of us"), (1, "under gnu general"), (1, "x general public license"), (1, "mit license"), (1, "mit license")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    found = [(str(r.doc_id), r.n_words, r.base_labels) for r in document_licenses_job(spark, str(tmp_path)).collect()]
    assert sorted(found) == [("1", 2, "mit"), ("1", 2, "mit"), ("1", 3, ""), ("1", 4, ""), ("None", 2, "cc-by"), ("None", 3, "")]


def test_one_changed_word_and_changed_versions(spark):
    texts = ["This article is licensed under a Creative Commons Attribution", "licensed under the GNU General Public License, version 2",
             "licensed under the GNU General Public License, version 3", "licensed under CC BY-SA 4.0", "licensed under CC BY-NC 4.0",
             " ".join(f"{w} filler words between" for w in next(t for t, label in NOTICES.items() if label == "bsd").split())]
    found = {r.id_: r.notices for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["creative-commons"], 1: [], 2: ["gpl-3.0"], 3: [], 4: ["cc-by-nc-4.0"], 5: []}


def test_whole_licences_as_templates(spark):
    """A made-up licence of 300 words; copies with some words changed, left out or added are found, half of it is not."""
    rng = random.Random(9)
    words = [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + "xyz"[i % 3] for i in range(300)]
    changed = [w for i, w in enumerate(words) if i % 60] + ["end"]
    changed[100:101] = ["two", "new"]
    texts = [" ".join(words), "Intro. " + ", ".join(changed), " ".join(words[:150]), " ".join(words[:150] + ["other"] * 400 + words[150:])]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices={" ".join(words): "own"})
    assert {r.id_: r.notices for r in found.collect()} == {0: ["own"], 1: ["own"], 2: [], 3: []}
