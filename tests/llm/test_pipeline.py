import pyarrow as pa
import pytest

import corpus_pipeline
from stationlab.llm import jobs
from stationlab.session import create_small_dataframe
from tests.llm.support import generate_prose, generate_junk_text
from tests.support import to_tuples

CLEAN_DOCS = {
    n: f"{generate_prose(n, 40)}\n{generate_prose(n + 500, 40)}" for n in range(40)
}
INJECTED_DOCS = {
    100: generate_junk_text(100, 60),
    101: f"{generate_prose(101, 40)}\n{generate_prose(1, 40)}.",
    102: CLEAN_DOCS[2],
    # Same words with different line breaks, so only document-level deduplication detects it.
    103: CLEAN_DOCS[3].replace("\n", " "),
    104: f"{generate_prose(104, 30)} {generate_prose(999, 30)}",
}
JUNK_DOCS = {n: generate_junk_text(n, 60) for n in range(200, 240)}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | INJECTED_DOCS | JUNK_DOCS
    documents = [(doc_id, text, "xx", len(text)) for doc_id, text in texts.items()]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, n_chars long"),
        "labels": (
            [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, generate_prose(999, 30))], "item_id long, text string"),
    }
    for name, table in tables.items():
        create_small_dataframe(spark, *table).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_documents(spark, data, tmp_path):
    encoded = dict(
        to_tuples(
            corpus_pipeline.run(spark, data, str(tmp_path)).select("doc_id", "ids")
        )
    )
    remaining_ids = set(CLEAN_DOCS | INJECTED_DOCS | JUNK_DOCS)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, *JUNK_DOCS}, {102}, {103}, {104}]
    ):
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert stage_df.dtypes == jobs.read_table(spark, data, "documents").dtypes
        remaining_ids, rows = remaining_ids - removed_ids, stage_df.collect()
        assert sorted(row.doc_id for row in rows) == sorted(remaining_ids)
        assert all(row.n_chars == len(row.text) for row in rows)
    texts = jobs.load_piece_model().decode(pa.array(list(encoded.values())))
    assert dict(zip(encoded, texts)) == CLEAN_DOCS | {101: generate_prose(101, 40)}


def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, data, odd_docs, tmp_path
):
    for name, docs_df in {"odd": odd_docs, "none": odd_docs.limit(0)}.items():
        docs_df.write.parquet(str(tmp_path / name))
        table_paths = {
            table: f"{data}/{table}.parquet" for table in ("labels", "benchmark")
        }
        output_dir = str(tmp_path / f"{name}-out")
        rows = corpus_pipeline.run(
            spark, table_paths | {"documents": tmp_path / name}, output_dir
        ).collect()
        assert (
            spark.read.parquet(f"{output_dir}/decontamination").columns
            == docs_df.columns
        )
        assert bool(rows) == (name == "odd") and all(row.round_trip for row in rows)
