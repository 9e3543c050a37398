from flowlens.llm.__main__ import main
from tests.llm.support import make_documents_df, write_tables
from tests.support import collect_tuples


def test_corpus_job_accepts_options_and_writes_output(spark, store, tmp_path):
    source = write_tables(tmp_path, documents=make_documents_df(spark, ["a b c d e"]))
    main(
        [
            "packing_plan",
            "--source",
            source,
            "--output",
            store.folder,
            "--capacity",
            "4",
            "--show",
            "0",
        ]
    )
    assert collect_tuples(
        store.table("packing_plan").read(), "piece", "start", "length"
    ) == [(0, 0, 2), (1, 2, 4)]
