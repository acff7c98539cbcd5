"""Vector links against all pairs, and preference pairs by hand."""

import numpy as np

from drivefit.llm.components import connected_components
from drivefit.llm.embeddings import BinaryCodes, linked_vectors, unit_vectors
from drivefit.llm.preferences import preference_pairs


def test_links_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 32))
    vectors = np.concatenate([rng.normal(size=(500, 32)), centres, centres + 0.2 * rng.normal(size=(60, 32)), centres[:5],
                              centres[0] + 0.05 * rng.normal(size=(600, 32))]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 5]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(10_000 + k, v) for k, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [got[k]["n_links"] for k in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    label = np.arange(len(vectors))
    for _ in label:
        label = np.where(linked, label, len(label)).min(axis=1)
    assert [got[k]["component_id"] for k in range(len(vectors))] == label.tolist()
    assert all((got[10_000 + k]["n_links"], got[10_000 + k]["component_id"]) == (0, 10_000 + k) for k in range(len(odd)))


def test_estimates_rule_out_strangers_and_keep_near_vectors():
    rng = np.random.default_rng(3)
    for size in (33, 64):
        centres = rng.normal(size=(200, size))
        unit = unit_vectors(np.concatenate([centres, centres + 0.3 * rng.normal(size=centres.shape)]))
        codes = BinaryCodes(8, 0.9, 0.999)
        likely, cosine = codes.may_link(size, *codes.codes(unit)), unit @ unit.T
        assert likely[cosine >= 0.9].all()
        assert likely[cosine < 0.5].mean() < 0.02


def test_no_vectors_and_other_columns(spark):
    schema = "vec_id long, embedding array<float>, id long, vector string, n_links string, copies int, size int"
    assert linked_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(k, [1.0, float(k // 2), 0.5], None, "x", "y", 7, 9) for k in range(4)]
    got = linked_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2)]


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(k, k + 1) for k in range(300)]
    star = [(1000, k) for k in range(1001, 1300)]
    got = connected_components(spark.createDataFrame(chain + star + [(5000, 5000)], "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in got} == {(k, 0) for k in range(301)} | {(k, 1000) for k in range(1000, 1300)}


def test_shared_turns_become_the_prompt(spark):
    # These conversations are made up for the test.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello é"), (1, 2, "user", "More"), (1, 3, "assistant", "Yes"),
              (2, 0, "user", "Same"), (2, 0, "user", "Same"), (3, 0, None, None)]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (2, 0, "user", "Same"), (4, 0, "assistant", "Alone")]
    got = {r["conv_id"]: r for r in preference_pairs(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    first = got[1]
    assert (first["prompt_turns"], first["prompt"], first["differs"]) == (1, "<|user|>\nHi\n<|end|>\n", True)
    learned = lambda side: [side["text"][s["start"]:s["end"]] for s in side["learned"]]
    assert learned(first["chosen"]) == ["Hello é\n<|end|>", "Yes\n<|end|>"]
    assert learned(first["rejected"]) == ["No\n<|end|>"]
    assert (got[2]["prompt_turns"], got[2]["chosen"]["text"], got[2]["differs"]) == (1, "", False)
    assert (got[3]["prompt"], got[3]["differs"], got[4]["differs"]) == ("", False, False)
    assert preference_pairs(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0
