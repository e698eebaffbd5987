"""Stored model scores: every distinct text reaches the model once, also across runs."""

import numpy as np

from stancetide.operators.classify import TextModel
from stancetide.operators.score_store import label_new_posts, stored_scores


def _model(log):
    """A model made up for the test, which notes every text that it sees."""

    def load():
        def predict(texts):
            with open(log, "a") as out:
                out.writelines(f"[{t}]\n" for t in texts)
            return np.array([[0, len(t) == 0, len(t)] for t in texts], dtype=np.float32)

        return predict

    return TextModel(load)


def test_each_text_reaches_the_model_once(spark, tmp_path):
    log, store = tmp_path / "seen", str(tmp_path / "scores")
    model = _model(str(log))
    runs = [
        [(1, 1, "Good day @you"), (2, 1, "good DAY"), (3, 1, "!!!"), (4, 1, None)],
        [(5, 2, "good day"), (6, 2, "other"), (7, 3, "other"), (8, 3, "third")],
    ]
    for rows in (runs[0], runs[0], runs[1], runs[1]):
        posts = spark.createDataFrame(rows, "id long, run int, tweet string")
        found = {r.id: r.label for r in label_new_posts(posts, model, store).collect()}
        assert found == {k: None if t is None else "Neutral" if t == "!!!" else "Positive" for k, _, t in rows}
    assert sorted(log.read_text().splitlines()) == ["[]", "[good day]", "[other]", "[third]"]
    assert sorted(r.run for r in stored_scores(spark, store, "int").collect()) == [1, 1, 2, 3]
