import random

import pyarrow as pa
import pytest

from carespine.llm.jobs import licence_labels
from carespine.llm.licence_templates import TEMPLATES, Template
from carespine.llm.licences import TemplateIndex
from tests.llm import brute
from tests.llm.tables import assert_same_rows

INDEX = TemplateIndex(TEMPLATES)
GPL_NOTICE = (
    "under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License"
)


def get_licence_scores(text):
    matches = INDEX.scan(pa.array([text])).field("matches")[0].as_py()
    return {match["label"]: match["score"] for match in matches}


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_docs):
    assert_same_rows(
        licence_labels(spark, sample_dir), brute.find_licence_statements(sample_docs)
    )


def test_phrases_match_at_any_offset_but_not_across_documents(spark, folder):
    fragments = [
        "CC",
        "by",
        "-NC",
        "under the",
        "MIT",
        "License,",
        "apache",
        "version",
        "2.0",
        "é",
    ]
    texts = [
        " ".join(random.Random(seed).choices(fragments, k=seed % 60))
        for seed in range(1_500)
    ]
    texts += ["cc by", "nc", None, "", "cc by nc " * 5_000, "x " * 300_000 + "cc_by_nc"]
    docs = [*enumerate(texts), (None, "cc by nc"), (None, "cc by nc")]
    result = licence_labels(spark, folder(documents=docs))
    assert_same_rows(result, brute.find_licence_statements(docs))
    assert result.filter("labels <> base_labels OR score <> int(n_base > 0)").isEmpty()
    assert licence_labels(spark, folder(documents=[])).isEmpty()


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_each_template_matches_only_its_own_label(template):
    assert get_licence_scores(
        f"Some words.\n# {template.text.upper()}\nMore words."
    ) == {template.label: 1.0}


def test_fuzzy_match_allows_rewording_but_requires_key_phrases():
    reworded = GPL_NOTICE.replace("as published by", "(GPL) as it is issued by")
    assert (
        list(get_licence_scores(reworded)) == ["gpl-3"]
        and 0.8 < get_licence_scores(reworded)["gpl-3"] < 1
    )
    assert list(get_licence_scores(GPL_NOTICE.replace("GNU", "GNU Lesser"))) == ["lgpl"]
    assert not get_licence_scores(GPL_NOTICE.replace("version 3", "version 4"))
    assert not get_licence_scores(GPL_NOTICE.replace("either", "far " * 30))


def test_rejects_key_phrase_missing_from_template_text():
    with pytest.raises(ValueError, match="key phrase"):
        TemplateIndex([Template("own", "free to use", ("free to sell",))])
