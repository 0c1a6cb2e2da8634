"""Texts, labels and columns that once ended a job. All of them are made up."""

import os

import pandas as pd
import pyarrow as pa
from tests.llm.test_corpus import documents
from tickflow.llm import personal_data, pieces, toxicity


def test_address_parts_of_thousands_of_zeros():
    text = "0" * 5000 + "1.2.3.4"
    assert [s[:3] for s in personal_data.find_spans(text) if s[0] == "ip"] == [("ip", 0, len(text))]
    assert not [s for s in personal_data.find_spans("1.2.3.256") if s[0] == "ip"]


def test_scores_stand_beside_spans(spark, tmp_path):
    documents(spark, [None, "", "mail jo@mail.example or 10.0.0.1"]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert found[0].scores == found[1].scores == [] and len(found[2].scores) == 2 == found[2].spans.count(",") + 1


def test_texts_of_all_private_letters():
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = ["".join(map(chr, range(0xE000, 0xF900))), " a  b ", "", None, "x", "  "]
    for array in (pa.array(texts), pa.array(["cut off", *texts])[1:]):
        assert pieces.decode(pieces.encode(array, vocabulary), vocabulary).to_pylist() == texts


def test_few_toxic_labels(spark):
    docs = documents(spark, ["you fool", "good day", None])
    few = pd.DataFrame({"text": ["you fool", "good day"], "label": [1, 0], "weight": [1.0, 3.0]})
    assert {r.score for r in toxicity.rate_toxicity(docs, few).collect()} == {0.25}
    assert toxicity.rate_toxicity(docs, few[:0]).where("score = 0").count() == 3
    # the toxic texts come last, and still every part has some
    texts = [f"good day number {i}" for i in range(60)] + [f"you utter fool {i}!" for i in range(12)]
    train = pd.DataFrame({"text": texts, "label": [0] * 60 + [1] * 12, "weight": 1.0})
    scores = {r.doc_id: r.score for r in toxicity.rate_toxicity(docs, train).collect()}
    assert scores[0] > 0.5 > scores[1]
