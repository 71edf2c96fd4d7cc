"""The whole pipeline on planted cases. All texts, the insults too, are made up for the tests."""

import random
from collections import Counter
from unittest.mock import Mock, patch

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    make_dirty_documents,
    split_words,
)
from tillvine.llm.corpus import read_corpus_table, materialise
from tillvine.session import create_local_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_data_folder(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    make_dirty_documents(create_local_df(spark, rows, DOCUMENTS)).coalesce(
        2
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean = {
        i: " ".join(random_words(rng, rng.randrange(40, 150), 400)) for i in range(200)
    }
    toxic = {200 + i: f"{clean[i]} grumph blorg grumph" for i in range(40)}
    exact_duplicates = {300 + i: clean[i] for i in range(10)}
    near_duplicates = {400 + i: f"{clean[50 + i]} postscript" for i in range(10)}
    edge_cases = dict(enumerate([None, "", *EDGE_CASE_TEXTS[-3:]], 500))
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(0, 240, 2)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        clean | toxic | exact_duplicates | near_duplicates | edge_cases,
        labels,
    )

    docs = read_corpus_table(spark, data_dir, "documents")
    stage_outputs = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, data_dir), name)
        stage_outputs.append(docs.collect())
    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert set(non_toxic) == {
        None,
        *clean,
        *exact_duplicates,
        *near_duplicates,
        *edge_cases,
    }
    assert exact_deduped == Counter(set(non_toxic) - {None, 500, *range(10)})
    assert near_deduped == Counter(set(exact_deduped) - set(near_duplicates))
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    words_before_mix, words_after_mix = (
        sum(len(split_words(row.text)) for row in rows) for rows in stage_outputs[2:4]
    )
    assert abs(words_after_mix - 1.5 * words_before_mix) < 40
    assert encoded == mixed
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in stage_outputs[-1]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, {}, [])).collect()
        == []
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    first_stage = Mock(side_effect=lambda _, docs, data_dir: docs.filter("doc_id > 1"))
    second_stage = Mock(side_effect=lambda _, docs, data_dir: docs.distinct())
    dirs = [
        write_data_folder(spark, tmp_path, {1: "a", 2: "b", 3: "c"}, []),
        f"{tmp_path}/work",
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first_stage)])
    corpus_pipeline.resume(spark, *dirs)
    corpus_pipeline.STAGES.append(("second", second_stage))
    with patch.object(corpus_pipeline.storage, "create_marker", side_effect=OSError):
        with pytest.raises(OSError):
            corpus_pipeline.resume(spark, *dirs)
    corpus_pipeline.main(dirs, spark)

    assert (first_stage.call_count, second_stage.call_count) == (1, 2)
    report = [line.split()[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["first", "4"], ["second", "2"]]
