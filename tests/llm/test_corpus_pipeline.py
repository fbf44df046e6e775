"""Steps of the corpus pipeline on odd rows."""

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    # Texts made up for the test.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(None, a), (1, a), (None, b), (None, c), (None, c + " end"), (7, d), (7, d), (7, "other words"), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    got = [(r.doc_id, r.text) for r in kept]
    assert len(got) == 6 and len({text for _, text in got if text in (c, c + " end")}) == 1
    assert {x for x in got if x[1] not in (c, c + " end")} == {(1, a), (None, b), (7, d), (7, "other words"), (None, None)}


def made_up_corpus(spark):
    """Made up for the test: long texts of their own, near copies of one that share most of its lines, and a secret."""
    def lines(name, n):
        return [" ".join(f"{name}{i}word{j}" for j in range(12)) for i in range(n)]

    shared = lines("copy", 8)
    texts = {n: "\n".join(lines(f"own{n}x", 6)) for n in range(5)}
    texts |= {10 + n: "\n".join([*shared[:n], f"changed line number {n}", *shared[n + 1 :]]) for n in range(4)}
    texts[20] = "\n".join([*lines("s", 5), "password: abcdefgh12345678"])
    rows = [(i, text, "en", f"host{i}", len(text), "extra") for i, text in texts.items()]
    return texts, spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, line_dedup string")


def test_copies_leave_no_remnants(spark):
    texts, docs = made_up_corpus(spark)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "line_dedup"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(5), 10, 20}
    assert all(kept[i].text == texts[i] for i in [*range(5), 10])
    assert "abcdefgh12345678" not in kept[20].text and kept[20].text.startswith("s0word0")
    assert all(r.n_chars == len(r.text) and r.line_dedup == "extra" for r in kept.values())


def test_packing_places_all_documents(spark):
    texts, docs = made_up_corpus(spark)
    placed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in placed} == set(texts) and len({(r.sequence_id, r.offset) for r in placed}) == len(placed)
