"""Changes between catalog snapshots, one hand-made record for each kind."""

from taxonomist.operators.diff import diff_summary, snapshot_diff

SCHEMA = ("source_id string, name string, type_name string, description string, category_id int, "
          "subcategory_id int")
SAME = ("Weld", "Hard", None, 1, 10)


def test_each_change_is_labelled_by_its_first_difference(spark):
    before = {"same": SAME, "gone": SAME, "name": SAME, "type": SAME, "text": SAME, "group": SAME,
              "part": SAME, "several": SAME}
    after = {"same": SAME, "new": SAME, "name": ("Welding", *SAME[1:]), "type": ("Weld", None, None, 1, 10),
             "text": ("Weld", "Hard", "Joins metal", 1, 10), "group": ("Weld", "Hard", None, 2, 11),
             "part": ("Weld", "Hard", None, 1, None), "several": ("Solder", "Soft", "x", 3, 4)}
    prev, curr = (spark.createDataFrame([(k, *v) for k, v in x.items()], SCHEMA) for x in (before, after))
    diff = snapshot_diff(prev, curr)
    rows = {r.source_id: r for r in diff.collect()}
    assert {k: r.change_type for k, r in rows.items()} == {
        "new": "added", "gone": "removed", "name": "renamed", "type": "type_changed",
        "text": "description_changed", "group": "category_changed", "part": "subcategory_changed",
        "several": "renamed"}
    assert (rows["new"].prev_name, rows["new"].curr_name) == (None, "Weld")
    assert (rows["group"].prev_category_id, rows["group"].curr_category_id) == (1, 2)
    assert [tuple(r) for r in diff_summary(diff).collect()][-2:] == [("subcategory_changed", 1), (
        "type_changed", 1)]
