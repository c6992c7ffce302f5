"""Tests for location path repair. All addresses and their corrupted variants are synthetic."""

from tests.builders import make_staging_row, staged
from tillhouse.dataset import Dataset
from tillhouse.mining.places import repair_paths
from tillhouse.model.lines import GEO_PATH

UPPER = ("North", "Coast", "Aland", "Upper")
LOWER = ("North", "Coast", "Aland", "Lower")
MILLTOWN = (*UPPER, "Milltown", "01001")
HARBOUR = (*UPPER, "Hárbour", None)
VALID_ADDRESSES = [
    MILLTOWN,
    HARBOUR,
    (*LOWER, "Milltown", "55001"),
    (*UPPER, "Hilltown", "77001"),
    (*UPPER, "Hilltown", "77002"),
    (*UPPER, "Ward 1", None),
    (*UPPER, "Ward 2", None),
    (*UPPER, "Vale - Newbridge", None),
]
DIRTY_ADDRESSES = {
    (*UPPER, "MILLTOWN\xa0", "1001"): (MILLTOWN, "format"),
    (*UPPER, "Milltown - ask at the desk", "01001"): (MILLTOWN, "format"),
    (*UPPER, "Ha\u0301rbour", ""): (HARBOUR, "format"),
    (*UPPER, "Miltown", "01001"): (MILLTOWN, "spelling"),
    ("North", "Coast", "Alland", "Upper", "Milltown", "01001"): (MILLTOWN, "spelling"),
    (None, "Coast", "Aland", None, "Milltown", "01001"): (MILLTOWN, "completion"),
    (*UPPER, None, "01001"): (MILLTOWN, "completion"),
    (*UPPER, "Milltown", None): (MILLTOWN, "completion"),
    (None, "Coast", "Aland", None, "Milltown", None): (
        (*UPPER[:3], None, "Milltown", None),
        "completion",
    ),
    (*UPPER, "Hilltown", None): ((*UPPER, "Hilltown", None), None),
    (None,) * 6: ((None,) * 6, None),
}


def test_repairs_dirty_paths_without_merging_similar_locations(spark):
    paths = [*VALID_ADDRESSES * 5, *DIRTY_ADDRESSES]
    repaired = repair_paths(
        staged(spark, [make_staging_row(**dict(zip(GEO_PATH, path))) for path in paths])
    ).collect()
    actual = {row[:6]: (row[8:14], row.repairs) for row in repaired}
    assert actual == {
        **{path: (path, None) for path in VALID_ADDRESSES},
        **DIRTY_ADDRESSES,
    }
    assert len({row.place_id for row in repaired}) == len(
        {row[8:14] for row in repaired}
    )


def test_maps_every_row_to_a_location_and_fills_most_incomplete_paths(spark, large_dir):
    staged_df = Dataset(spark, large_dir).staged()
    repaired = repair_paths(staged_df).collect()
    locations = {row[7:14] for row in repaired}
    assert len(repaired) == staged_df.select(*GEO_PATH).distinct().count()
    assert sum(row.line_count for row in repaired) == staged_df.count()
    assert (
        len(locations)
        == len({location[1:] for location in locations})
        == max(location[0] for location in locations)
    )
    incomplete_before = sum(None in row[:5] for row in repaired)
    assert sum(None in row[8:13] for row in repaired) < 0.1 * incomplete_before
