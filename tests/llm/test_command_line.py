"""Test the command-line interface for the corpus jobs."""

from lapsewise.cli import main
from lapsewise.llm.__main__ import COMMANDS
from tests.llm import corpus


def test_corpus_job_writes_result_to_parquet(spark, tmp_path):
    data_dir = corpus.write_data_dir(
        tmp_path, documents=corpus.create_documents_df(spark, ["same", "same", "other"])
    )

    assert (
        main(
            ["exact_duplicates", data_dir, "--to-parquet", str(tmp_path / "marks")],
            spark,
            COMMANDS,
        )
        == 0
    )

    result_df = spark.read.parquet(str(tmp_path / "marks"))
    assert dict(result_df.select("doc_id", "kept").collect()) == {
        0: False,
        1: True,
        2: True,
    }
