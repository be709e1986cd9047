"""End-to-end test that the corpus pipeline output reflects every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import generate_text, table


def test_drops_bad_documents_and_upsamples_small_source(spark, tmp_path):
    crawl = [(n, generate_text(n, 80), "north", "crawl") for n in range(60)]
    books = [
        (n, generate_text(n, 80, "south"), "south", "books") for n in range(60, 66)
    ]
    bad_docs = [
        (100, "404 ... 500", "north", "books"),
        (101, books[0][1].replace(" ", ""), "south", "books"),
        (102, books[1][1].replace("a", "A"), "south", "books"),
    ]
    table(spark, crawl + books + bad_docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts_by_doc = Counter(row.doc_id for row in result)

    assert not counts_by_doc.keys() & {100, 101, 102}
    assert all(counts_by_doc[row[0]] == 4 for row in books)
    assert Counter(counts_by_doc[row[0]] for row in crawl) == {1: 42, 0: 18}
    assert all(4 * row.n_tokens == len(row.token_ids) > 0 for row in result)
