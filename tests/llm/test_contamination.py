"""Benchmark questions in documents, word for word and re-parameterised."""

from __future__ import annotations

import os
import re

import pytest

from quarry.llm.contamination import LEAST_RUN, contaminated_documents, find_contamination

# made up for the test
QUESTION = "A train leaves Boston at 5 pm and goes 60 miles to Salem while Anna waits 5 hours in Boston for the slow evening train."
FARMER = "A farmer sells 5 red apples and 5 green pears to his neighbour every day"
OTHER = "Why do all the red birds in this large garden sing so loud before the sun has come up again?"
FILLER = "some text that has nothing to do with it and goes on for a while "


def found(spark, texts, items=(QUESTION, OTHER)):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, item_id int").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()}


def test_verbatim_and_changed_questions(spark):
    texts = [
        FILLER * 3 + QUESTION + " " + FILLER,
        FILLER + QUESTION.replace("Boston", "Paris").replace("Anna", "Marie").replace("5", "7").replace("60", "90"),
        FILLER + QUESTION.replace("in Boston", "in Paris").replace("waits 5", "waits 8"),  # the first 16 words are equal
        OTHER.upper().replace(" ", "\n "),
        FILLER * 40,
        " ".join(OTHER.split()[: LEAST_RUN - 1]),
        None,
        "",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18",
    ]
    assert found(spark, texts) == {(0, 0), (1, 0), (2, 0), (3, 1)}


def test_slots_agree_within_a_stretch(spark):
    texts = [
        FILLER + FARMER.replace("5", "7"),
        FILLER + FARMER.replace("5 green", "8 green"),  # one number became two, with fewer than LEAST_RUN words on either side
        FILLER + "A train leaves Rome at 5 " + QUESTION.split(" at 5 ")[1],  # Boston comes again, but 15 words agree before it
        FILLER + " ".join([*OTHER.split()[:6], "grey", *OTHER.split()[7:]]),  # the longer run is behind the changed word
    ]
    assert found(spark, texts, [FARMER, QUESTION, OTHER]) == {(0, 0), (2, 1), (3, 2)}


def test_copies_in_other_letters(spark):
    german = "Warum fuhr Anna mit dem Zug nach Bremen, als Peter im Garten die Blumen der Tante Ida mit Wasser goss?"
    copies = [q for text in (german, QUESTION) for q in (text.lower(), text.upper(), text.lower().replace("60", "90"))]
    texts = ["x " * before + q + " y" * 9 for before in range(5) for q in copies]
    assert found(spark, texts, [german, QUESTION]) == {(i, i % 6 // 3) for i in range(len(texts))}


def test_questions_full_of_names_and_numbers(spark):
    title = "What Is The Name Of The River That Flows Through The City Of Paris And Ends In The Sea"
    prime = "Which of these is prime: 21 27 33 39 45 49 51 53 55 57 63 65 69 75"
    table = "Name | Total | | --- | --- | --- | --- | --- | --- | --- | --- | 1 | 2"
    texts = ["x " * before + q + " y" * 9 for before in range(5) for q in (title, prime)]
    others = ["Sum | Total | | --- | --- | --- | --- | --- | --- | --- | --- | 3 | 4", "21 27 33 39 45 49 51 53 1 2 3 4 5 6 7 8 9"]
    assert found(spark, texts + others, [title, prime, table]) == {(i, i % 2) for i in range(len(texts))}


def test_short_questions(spark):
    items = ["What is the capital of France ?", "Who wrote “Faust”?", "What is 2 + 3?", "Why?", "?", " ".join(OTHER.split()[: LEAST_RUN - 1])]
    texts = [
        FILLER * 2 + "**what is the capital of France?** Paris. Who wrote Faust",
        "What is the capital of all France? What is 2 - 3?",
        "what is 2 + 3",
        "Nobody knows. (Why?)",
        FILLER + OTHER,
        "",
        None,
    ]
    assert found(spark, texts, items) == {(0, 0), (0, 1), (2, 2), (3, 3), (4, 3), (4, 5)}


@pytest.mark.parametrize("before", range(7))
def test_the_shortest_run_is_found_at_any_place(spark, before):
    words = OTHER.split()
    texts = ["x " * before + " ".join(words[i : i + LEAST_RUN]) + " y" * 9 for i in range(len(words) - LEAST_RUN + 1)]
    assert found(spark, texts) == {(i, 1) for i in range(len(texts))}


def test_odd_tables(spark):
    assert found(spark, [QUESTION] * 3, [None, "", QUESTION, QUESTION, "7 8 9 10 " * 9]) == {(d, i) for d in range(3) for i in (2, 3)}
    assert found(spark, [""], [QUESTION]) == set()


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, items = [{r[0]: r[1] or "" for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()} for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    held = {(d, i) for d, text in docs.items() for i, q in items.items() if q in text}
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(spark, folder).collect()}
    assert held and held <= got
    for d, i in got - held:  # not the whole question, but a long part of it
        words, text = re.findall(r"\S+", items[i]), " ".join(docs[d].split())
        assert any(" ".join(words[k : k + LEAST_RUN - 2]) in text for k in range(len(words) - LEAST_RUN + 3))
