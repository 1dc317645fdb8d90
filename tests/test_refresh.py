"""Updating a corpus from deliveries, against one build over the pages that count."""

from collections import Counter
from datetime import datetime

import pytest

from leadlens import FEMALE, MALE
from leadlens.plans import refresh
from leadlens.sources.tables import SCHEMAS

PEOPLE = [("Q1", [MALE], ["o"], "A", "Ann"), ("Q2", [FEMALE], ["o", "p"], "B", "Bea"), ("Q2", [FEMALE], ["o", "p"], "B", "Bea"),
          ("Q3", [MALE, FEMALE], [], "C", "Cid"), ("Q4", [FEMALE], [], None, "Dot"), ("Q5", [MALE], ["o"], "E", "Eve")]


def page(page_id, title, revision, text, redirect=None):
    return (page_id, title, 0, redirect and (redirect,), (revision, datetime(2020, 1, 1), (text, 1)))


EARLIER = [page(1, "Ann", 10, "first"), page(2, "Bea", 10, "bea"), page(3, "Cid", 10, "cid"), page(4, "Dot", 20, "dot"),
           page(5, "Old", None, "unnamed"), page(6, "Ann", 5, "twin"), page(8, "Bea", 1, None)]
NEWER = [page(1, "Ann", 11, "'''second''' ==x=="), page(1, "Ann", 10, "first"), page(2, "Bea", 12, "", "Ann"), page(4, "Dot", 19, "late"),
         page(4, "Dot", 20, "dot"), page(4, "Dot", 20, "other dot"), page(5, "Eve", 3, "named"), page(7, "Dot", 1, "new")]


@pytest.fixture
def update(spark, tmp_path):
    people = spark.createDataFrame(PEOPLE, "id string, gender array<string>, occupation array<string>, name string, wiki_title string")
    steps = []

    def run(rows):
        out = f"{tmp_path}/{len(steps)}"
        delivery = spark.createDataFrame(rows, SCHEMAS["article_pages"])
        report = refresh.update_corpus(spark, people, delivery, out, before=steps[-1] if steps else None)
        steps.append(out)
        return tuple(report.first()), Counter((r.id, r.gender, r.wiki_title, r.overview) for r in refresh.snapshot_corpus(spark, out).collect())
    return run


WANT = Counter([("Q1", MALE, "Ann", "second "), ("Q1", MALE, "Ann", "twin"), ("Q4", FEMALE, "Dot", "dot"),
                ("Q4", FEMALE, "Dot", "other dot"), ("Q4", FEMALE, "Dot", "new"), ("Q5", MALE, "Eve", "named")])


def test_deliveries_update_the_corpus(update):
    report, corpus = update(EARLIER)
    assert report == (3, 0, 0) and corpus == Counter({
        ("Q1", MALE, "Ann", "first"): 1, ("Q1", MALE, "Ann", "twin"): 1, ("Q2", FEMALE, "Bea", "bea"): 2, ("Q4", FEMALE, "Dot", "dot"): 1})
    assert update(NEWER) == ((1, 2, 1), WANT)  # Eve came, Ann and Dot changed, Bea became a redirect
    assert update(NEWER) == ((0, 0, 0), WANT)
    assert update(EARLIER) == ((0, 0, 0), WANT)
    assert update([]) == ((0, 0, 0), WANT)


@pytest.mark.parametrize("first", [0, 1])
def test_the_order_of_deliveries_does_not_matter(update, first):
    rows = EARLIER + NEWER
    update(rows[first::2])
    assert update(rows[1 - first::2])[1] == WANT
