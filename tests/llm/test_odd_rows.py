"""Every operator and stage on nulls, blanks, very long texts, repeated rows, clashing columns and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import bpe, jobs, languages, linedup, mixture, nearest, neardup, personal, quality, toxicity, urls
from tests.llm import brute


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(i, i % 2, (i // 2) % 2) for i in range(30)] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int"
    )


@pytest.fixture(scope="module")
def operators(labels):
    return {
        "languages": lambda d: languages.identify_languages(d, languages.learn_languages(d)),
        "near-duplicates": neardup.near_duplicates,
        "quality": lambda d: quality.judge_quality(d, labels),
        "mixture": mixture.mix_sources,
        "lines": linedup.drop_repeated_lines,
        "personal": personal.find_personal_data,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, labels)),
        "tokens": lambda d: bpe.tokenize(d, jobs.vocabulary()),
    }


@pytest.mark.parametrize(
    "name", ["languages", "near-duplicates", "quality", "mixture", "lines", "personal", "toxicity", "tokens"]
)
def test_one_row_for_each_document(operators, odd_documents, empty_documents, name):
    found = operators[name](odd_documents)
    assert sorted(r.doc_id or -1 for r in found.collect()) == sorted(r.doc_id or -1 for r in odd_documents.collect())
    assert operators[name](empty_documents).collect() == []


def test_texts_without_letters_have_no_language(operators, odd_documents):
    found = operators["languages"](odd_documents).where("doc_id < 8 or doc_id in (24, 25)")
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}


def test_near_duplicates_of_odd_texts(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.where("doc_id is not null").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(odd_documents).where("doc_id is not null").collect()}
    assert found == brute.near_duplicates(rows)


def test_personal_data_of_odd_texts(spark):
    # made-up data, none of it belongs to anyone
    texts = [
        "a.b@c.de@f.gh x@y @z.com a@b..c",
        "1.2.3.4.5.6.7.8 256.1.1.1 00001.2.3.4",
        "4111 1111 1111 1111, 4111-1111-1111-1112 0000000000000",
        "+1 (017) 555-7713 +49 30 +123456789012345678",
        "iban DE89 3704 0044 0532 0130 00 and DE89 3704 0044 0532 0130 01",
        '😀 token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" \u0001 m@n.op',
        "9" * 30_000 + " " + "a" * 30_000 + "@",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.stop, s.kind) for s in r.spans] for r in personal.find_personal_data(frame).collect()}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[2] in ("email", "ip", "card", "phone")] == brute.fixed_spans(text)
    assert [s[2] for s in found[4]] == ["iban"]
    assert (11, 51, "secret") in found[5]


@pytest.mark.parametrize(
    ("before", "value", "after", "kind"),
    # made-up data, none of it belongs to anyone
    [
        ("IBAN ", "DE89370400440532013000", " Bank", "iban"),
        ("IBAN ", "DE89 3704 0044 0532 0130 00", " 100 EUR", "iban"),
        ("IBAN ", "DE89370400440532013000", " BIC COBADEFF", "iban"),
        ("AT12 IBAN ", "DE89 3704 0044 0532 0130 00", "", "iban"),
        ("token=", "24be64439e3e49cf46b2d7c90f3602a3", "", "secret"),
        ("export LONG_SERVICE_NAME_ACCESS_TOKEN=", "24be64439e3e49cf46b2d7c90f3602a3==", "\n", "secret"),
        ("password: ", "a1b2" * 100, " end", "secret"),
    ],
)
def test_values_next_to_other_text(spark, before, value, after, kind):
    frame = spark.createDataFrame([(1, before + value + after)], "doc_id long, text string")
    (row,) = personal.find_personal_data(frame).collect()
    found = [(s.start, s.stop) for s in row.spans if s.kind == kind]
    assert found == [(len(before), len(before) + len(value))]


def test_urls_without_host(spark):
    rows = [(1, None), (2, "no address"), (3, "x://EXAMPLE.org/es/1"), (3, "x://EXAMPLE.org/es/1"), (None, "http://a.com/fr/?q"), (5, "://org")]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert sorted((r.host, r.path, r.rule) for r in found if r.rule is None) == [("", "", None), ("", "", None), ("org", "", None)]
    assert [r.verdict for r in found if r.rule == "example.org/es/"] == ["block", "block"]
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [9.0]), (6, [1.0, 0.5]), (7, []), (8, [-1e30, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(frame.where("vec_id < 8"), F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == brute.nearest(rows[:8], 0, 5)
    assert nearest.nearest_vectors(frame.limit(0), F.col("vec_id") == 0, 5).collect() == []


def test_repeated_passage_stays_in_its_first_document(spark, prose):
    passage = f"{prose(1, 30)}\n{prose(2, 30)}"
    rows = [(1, f"{prose(3, 9)}\n{passage}\nend"), (2, f"a title\n{passage}\n{prose(4, 9)}\nend"), (3, prose(5, 60)), (4, passage)]
    found = {r.doc_id: r.text for r in linedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: f"a title\n{prose(4, 9)}\nend", 3: rows[2][1], 4: ""}


def test_every_repeated_passage_goes(spark, prose):
    licence, other = f"{prose(1, 12)}\n\n{prose(2, 12)}", f"{prose(6, 15)}\n{prose(7, 15)}"
    short = [prose(seed, 8) for seed in (11, 12, 13)]
    rows = [
        (1, short[0]),
        (2, f"{short[1]}\nown"),
        (3, f"{licence}\n{prose(3, 30)}\n{other}\n{licence}"),
        (4, "\n".join(short)),
        (5, f"start\n{licence}\nmiddle\n{licence}\nend"),
        (6, f"{other}\nbetween\n{licence}\nlast"),
        (7, "\n".join(["title", *short, "end"])),
        (8, f"{short[2]}\n{short[0]}\nend"),
    ]
    found = {r.doc_id: r.text for r in linedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {5: "start\nmiddle\nend", 6: "between\nlast", 7: "title\nend"}


def test_repeated_passages_of_random_texts(spark):
    rng = random.Random(5)
    lines = ["", " ", "a", "b c", "d " * 7, "e " * 12, "f " * 19, "g " * 20, "h " * 30]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(300)]
    found = {r.doc_id: r.text for r in linedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute.without_repeated_passages(rows, linedup.MIN_BLOCK_WORDS)


def test_moved_and_repeated_runs_are_aligned_again():
    # lines 0-2 and 3-5 have changed places, 6-8 repeats the first run
    anchors = [(0, 1, 10), (1, 2, 11), (3, 4, 0), (4, 5, 1), (6, 7, 10), (7, 8, 11)]
    assert sorted(linedup.align(anchors)) == [(0, 2, 10), (3, 5, 0), (6, 8, 10)]
    assert linedup.align([]) == []


def test_blocks_name_the_earlier_document(spark, prose):
    first, second = f"{prose(1, 12)}\n{prose(2, 12)}", prose(3, 25)
    rows = [(1, f"title\n{first}"), (2, f"a\nb\n{second}"), (3, f"{second}\nown\n{first}")]
    found = linedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, [tuple(b) for b in r.blocks], r.cut) for r in found] == [(3, [(0, 0, 2, 2), (2, 3, 1, 1)], [0, 2, 3])]


def test_mix_meets_its_targets_without_ids(spark, prose):
    rows = [(None, prose(seed, 10), "abc"[seed % 3]) for seed in range(390)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.mix_to_weights(spark, documents, "").groupBy("source").count().collect()
    assert all(abs(r["count"] - 65 * (1 + "abc".index(r.source))) <= 1 for r in found) and len(found) == 3


def test_stages_on_odd_and_empty_documents(spark, odd_documents, empty_documents):
    for documents in (odd_documents, empty_documents):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, documents, "")
            assert name == "tokens" or found.columns == documents.columns
            found.collect()


def test_near_duplicates_are_dropped_row_by_row(spark, prose):
    first, second, third = (prose(seed, 60) for seed in (21, 22, 23))
    rows = [(4, f"{first} end"), (2, first), (4, second), (None, third), (None, third), (5, second), (5, second), (6, None), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2, first), (4, second), (None, third), (6, None), (6, None)], key=str)


def test_texts_stay_without_known_or_main_language(spark, prose):
    parts = [prose(seed, 200, 50, prefix) for seed, prefix in enumerate(("aka", "ebe", "ici"))]
    rows = [(i, part, f"l{i}") for i, part in enumerate(parts)] + [(3, "\n".join(parts), None), (4, "12 ?!", None), (5, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for labelled in (documents, documents.withColumn("lang", F.lit(None).cast("string"))):
        found = corpus_pipeline.keep_known_languages(spark, labelled, "").collect()
        assert sorted((r.doc_id, r.text) for r in found) == [r[:2] for r in rows[:4]]
