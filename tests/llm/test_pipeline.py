import corpus_pipeline
from carespine.llm.jobs import read_corpus_table
from carespine.runtime.scratch import materialize
from tests.llm import brute
from tests.support.compare import to_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, folder, samples):
    corpus, benchmark_items = (
        to_sorted_rows(read_corpus_table(spark, str(samples / "sf0.001"), name))
        for name in ("documents", "benchmark")
    )
    # Add synthetic rows: null text, an unknown language, and a fake email address.
    pii_text = " ".join(reversed(corpus[0][1].split())) + " jo.doe@mail.test"
    corpus += [
        (-1, None),
        (-2, "Это совсем другой язык. " * 9),
        (-3, pii_text),
        corpus[5],
    ]
    data_dir = folder(documents=corpus, benchmark=benchmark_items)

    docs = read_corpus_table(spark, data_dir, "documents")
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs[name] = to_sorted_rows(docs.select("doc_id", "text"))
        assert docs.columns == columns

    known_language_docs = outputs["language_id"]
    assert not {-1, -2} & dict(known_language_docs).keys() and len(
        known_language_docs
    ) >= 0.98 * len(corpus)
    canonical_ids = {
        row[0]
        for row in brute.find_duplicate_groups(known_language_docs, 5, 80)
        if row[-1]
    }
    assert outputs["near_dedup"] == sorted(
        {doc for doc in known_language_docs if doc[0] in canonical_ids}
    )
    contaminated_ids = {
        row[0]
        for row in brute.compute_contamination(outputs["near_dedup"], benchmark_items)
        if row[-1]
    }
    clean_docs = [
        doc for doc in outputs["near_dedup"] if doc[0] not in contaminated_ids
    ]
    assert contaminated_ids and outputs["decontamination"] == clean_docs
    assert dict(outputs["pii"]).keys() == dict(outputs["decontamination"]).keys()
    assert "jo.doe" not in dict(outputs["pii"])[-3]
    assert set(outputs["mixing"]) < set(outputs["pii"])
    assert len(set(outputs["mixing"])) < len(outputs["mixing"])


def test_empty_corpus_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder(documents=[], benchmark=[])).isEmpty()
