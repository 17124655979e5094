import corpus_pipeline
from rowtide.llm import queries
from rowtide.llm.corpus import stored
from tests.llm.corpus import documents, make_edge_case_rows, prose


def test_each_stage_removes_expected_documents(spark, write_tables):
    banner = "Sign up for our letter today"
    long_text = prose("long", 4000)
    rows = [(n, f"{banner}\n{prose(n)}", "en", "web", 0) for n in range(40)]
    rows += [
        (50, "too short", "en"),
        (51, " | ".join(str(1000 + n) for n in range(80)), "en"),
        (52, None),
        (53, rows[3][1], "en"),
        (54, long_text, "en"),
        (55, long_text.replace(". ", ".\n"), "en"),
        (56, f"{prose(56)} {prose('item', 12)}", "en"),
        (None, prose("no id"), "en"),
        rows[7],
    ]
    tables = write_tables(rows, items=[(1, prose("item", 12))])
    docs_df = queries.read_table(spark, tables.folder)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, tables.folder))
        assert output_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, removed_ids[name] = output_df, sorted(
            doc_id for (doc_id,) in removed_df.collect()
        )

    assert removed_ids == {
        "quality_rules": [50, 51, 52],
        "line_dedup": [53],
        "simhash_near_dedup": [7, 55],
        "benchmark_decontamination": [56],
    }
    assert docs_df.filter("doc_id < 2").orderBy("doc_id").collect() == [
        rows[0],
        (1, prose(1), "en", "web", len(prose(1))),
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, tables.folder)
    assert {row.doc_id for row in packed_df.collect()} == {*range(40), 54, None}


def test_shared_passage_produces_bounded_pairs_per_document(
    spark, empty, pairs_written
):
    passage = prose("quoted", 50)
    quotes = [f"{prose('longer', 30)} {passage}"] * 2 + [
        f"w{n} {passage}" for n in range(200)
    ]
    docs_df = documents(
        spark, [(n, f"{prose(n, 20)}\n{quote}") for n, quote in enumerate(quotes)]
    )
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark, docs_df, empty.folder
    ).orderBy("doc_id")
    first_occurrences = {n: f"\n{quotes[n]}" for n in (0, 2)}
    expected = [prose(n, 20) + first_occurrences.get(n, "") for n in range(len(quotes))]
    assert [row.text for row in deduplicated_df.collect()] == expected
    assert 0 < max(pairs_written) <= 25 * len(quotes)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    for name, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, docs_df, odd.folder).filter("doc_id = 120").count() == 1
        ), name


def test_empty_input_produces_empty_output(spark, empty):
    packed_df = corpus_pipeline.run(spark, empty.folder)
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]
