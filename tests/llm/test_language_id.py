import numpy as np
import pyarrow as pa
import pytest

from carespine.llm import kneser_ney
from carespine.llm.jobs import document_languages, read_corpus_table
from carespine.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_identifier,
)
from tests.llm import brute
from tests.llm.tables import assert_same_rows
from tests.support.compare import to_sorted_rows


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def identifier(corpus):
    return train_identifier(corpus, texts_per_language=300)


def fit(text, order=3):
    ((ngrams, counts),) = kneser_ney.NormalizedTexts(
        pa.array([text]), order
    ).count_grams()
    return kneser_ney.fit_character_model(
        ngrams.copy().view(np.uint32).reshape(-1, order), counts
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, corpus):
    labels = dict(to_sorted_rows(corpus.select("doc_id", "lang")))
    rows = to_sorted_rows(document_languages(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, brute.in_fold(doc_id, 0, 5)) for doc_id in labels
    ]
    assert np.mean([row[2] == labels[row[0]] for row in rows if row[1]]) > 0.98
    assert all(0 <= row[3] <= 1 for row in rows)
    assert np.mean([row[5] for row in rows]) < 0.01


def test_unknown_languages_are_rejected(spark, folder, identifier, sample_docs):
    # The unknown-language and gibberish texts are synthetic.
    unknown = [
        "Это совсем другой язык. " * 9,
        "xqz kjv wwpk zzgj " * 20,
        None,
        "",
        "12 + 3 ²",
    ]
    known = [sample_docs[1][1], sample_docs[1][1] * 2_000]
    data_dir = folder(
        documents=[*enumerate(known + unknown), (None, known[0]), (0, known[0])]
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    rows = to_sorted_rows(identify_languages(docs, identifier))
    assert [row[1] == "und" for row in rows[3:8]] == [False, False, True, True, True]
    identified_docs = drop_unidentified(docs, identifier)
    assert identified_docs.columns == docs.columns
    assert_same_rows(identified_docs, [(0,), (0,), (1,), (None,)])


@pytest.mark.parametrize("kind", ["twenty", "single", "unrelated"])
def test_rare_label_does_not_cause_false_positives(spark, corpus, kind):
    # The unknown-language, gibberish and rare-language texts are synthetic.
    unknown = [
        "xqz kjv wwpk zzgj " * 20,
        "Huomenna menemme yhdessä järvelle kalastamaan ja keitämme kahvia. " * 6,
        "Kesho tutakwenda sokoni kununua matunda na mboga kwa watoto wetu. " * 6,
        "Besok kami akan pergi ke pasar untuk membeli sayur yang segar. " * 6,
        "Domani andiamo insieme al mercato per comprare la frutta fresca. " * 6,
        "Morgen gaan wij samen naar de markt om verse groenten te kopen. " * 6,
    ]
    words = """hoje vamos passear pela cidade velha com os nossos amigos depois do almoço quando
        chove ficamos em casa lendo livros antigos sobre viagens longas pelo mar minha irmã trabalha
        numa escola pequena perto da praia onde crianças brincam todas as manhãs""".split()
    pt_texts = [
        " ".join(text) for text in np.random.default_rng(0).choice(words, (30, 8))
    ]
    labelled = sorted(to_sorted_rows(corpus.select("lang", "text").dropna()))
    mixed = list(dict(labelled).values())
    cases = {
        "twenty": (pt_texts[:20], pt_texts),
        "single": (pt_texts[:1],) * 2,
        "unrelated": (mixed,) * 2,
    }
    rare_texts, expected = cases[kind]
    labelled += [("rare", text) for text in rare_texts]
    identifier = train_identifier(
        spark.createDataFrame(labelled, "lang string, text string")
    )
    docs = spark.createDataFrame(
        enumerate(unknown + expected), "doc_id long, text string"
    )
    identified_texts = {
        row.text for row in drop_unidentified(docs, identifier).collect()
    }
    assert len(identified_texts.intersection(unknown)) == 0
    assert identified_texts == set(expected)


def test_duplicate_and_non_alphabetic_rows_do_not_change_model(spark, corpus):
    labelled = corpus.select("lang", "text")
    minority = (
        labelled.filter("lang = 'de' AND length(text) > 100").orderBy("text").limit(60)
    )
    labelled = labelled.filter("lang = 'en'").union(minority)
    noise_rows = [("de", text) for text in (minority.first().text, "12 + 3", None)]
    duplicates = spark.createDataFrame(noise_rows, labelled.schema).crossJoin(
        spark.range(5_000)
    )
    baseline = train_identifier(labelled)
    with_noise = train_identifier(labelled.union(duplicates.drop("id")))
    assert len(with_noise.models["de"][0]) == len(baseline.models["de"][0])
    assert all(map(np.array_equal, with_noise.models["de"], baseline.models["de"]))


def test_language_with_million_ngrams_does_not_affect_other_models(spark):
    # Synthetic texts of random Han characters.
    code_points = (
        np.random.default_rng(0).integers(0x4E00, 0x5E00, (110, 10_000)).tolist()
    )
    rows = [("aa", "".join(map(chr, text))) for text in code_points] + [
        ("zz", "abracadabra")
    ]
    models = train_identifier(
        spark.createDataFrame(rows, "lang string, text string")
    ).models
    expected = fit("abracadabra", order=4)
    assert len(models["zz"][0]) == len(expected[0])
    assert all(map(np.array_equal, models["zz"], expected))


def test_ties_resolve_to_first_language_and_missing_data_is_undetermined(spark, folder):
    docs = [(1, "same", "b"), (1, "same", "a"), (2, "other", None), (3, None, "c")]
    predictions = document_languages(spark, folder(documents=docs))[
        "doc_id", "lang_pred", "score"
    ]
    assert_same_rows(
        predictions, [(1, "a", 0.5), (1, "a", 0.5), (2, "a", 0.5), (3, "und", 0.0)]
    )
    unlabelled = document_languages(spark, folder(documents=[(2, "text")]))
    assert_same_rows(unlabelled, [(2, False, "und", 0.0)])
    assert document_languages(spark, folder(documents=[])).isEmpty()


@pytest.mark.parametrize("history", ["ab", "zb", "zz", "  "])
def test_probabilities_sum_to_one_for_any_history(history):
    ngrams = np.empty((kneser_ney.ALPHABET_SIZE, 3), np.uint32)
    ngrams[:, :2], ngrams[:, 2] = [*map(ord, history)], np.arange(len(ngrams))
    (probabilities,) = kneser_ney.probabilities([fit("Abracadabra, a cab!")], ngrams)
    assert probabilities.sum() == pytest.approx(1)


def test_unseen_history_favours_letters_with_high_continuation_counts():
    ngrams = np.array(["yya", "yyz"]).view(np.uint32).reshape(2, 3)
    ((prob_a, prob_z),) = kneser_ney.probabilities(
        [fit("ba ca da " + "qz " * 30)], ngrams
    )
    assert prob_a > prob_z


def test_bits_per_text_are_independent_of_batch_and_chunk_size(monkeypatch):
    models = [fit("abracadabra")]
    texts = ["Cab, a bar!", "", " a", None, "bra " * 9]
    expected = [
        kneser_ney.NormalizedTexts(pa.array([text]), 3).bits(models)[0, 0]
        for text in texts
    ]
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 7)
    assert kneser_ney.NormalizedTexts(pa.array(texts), 3).bits(models)[
        :, 0
    ] == pytest.approx(expected)
