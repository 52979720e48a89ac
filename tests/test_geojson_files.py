"""Features cut out of whole documents, whatever the size of the blocks that Spark reads them in."""

import json
import os

import pytest

from geotrends.sources.geojson import scan_boundaries, scan_features

# Made-up features for the test: braces, brackets, quotes and backslashes inside texts, and a 64-bit id.
FEATURES = [
    {"type": "Feature", "id": i, "properties": {"big": 9007199254740993 + i, "name": name, "tags": [{"a": [1, {"b": 2}]}, []]},
     "geometry": None if i % 3 == 0 else {"type": "Polygon", "coordinates": [[[i + 0.5, 1], [2, 3], [4, 5.25], [i + 0.5, 1]]] * (1 + i % 5)}}
    for i, name in enumerate(['plain', '}{][', 'a "quoted" }, {', 'back\\slash\\', '"features":[{', '\\"}', 'é}ñ', '', ',', 'line\nbreak}'] * 3)
]


@pytest.mark.parametrize("block", ["300b", "1500b", "128m"])
@pytest.mark.parametrize("layout", ["lines", "compact", "indented", "members around"])
def test_every_feature_comes_back_whole(spark, scratch, block, layout):
    crs = {"type": "name", "properties": {"name": "made up", "list": [{"x": 1}]}}
    document = {
        "lines": "\n".join(json.dumps(f) for f in FEATURES) + "\n",
        "compact": json.dumps({"type": "FeatureCollection", "features": FEATURES}, separators=(",", ":")),
        "indented": json.dumps({"features": FEATURES, "type": "FeatureCollection"}, indent=1, ensure_ascii=False),
        "members around": json.dumps({"type": "FeatureCollection", "crs": crs, "bbox": [0, 1], "features": FEATURES, "also": crs}),
    }[layout]
    with open(os.path.join(scratch, "layer.geojson"), "w") as f:
        f.write(document)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = [json.loads(r.feature) for r in scan_features(spark, scratch).collect()]
        ids = {r.id: r.big for r in scan_boundaries(spark, scratch, ["big"]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.files.openCostInBytes", old[1])
    assert sorted(got, key=lambda f: f["id"]) == FEATURES
    assert ids == {str(f["id"]): str(f["properties"]["big"]) for f in FEATURES}


def test_files_without_features(spark, scratch):
    for name, text in {"a": "", "b": "\n", "c": '{"type":"FeatureCollection","features":[]}', "d": '{"type":"Point"}'}.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    assert scan_features(spark, scratch).count() == 0
