import gc
import weakref
from types import SimpleNamespace

import pyarrow as pa

from geotrends.llm import decontamination, pieces


def test_a_worker_drops_the_subword_model_when_it_turns_to_other_work(spark):
    model = pieces.read_model()
    held = weakref.ref(pieces.held_model(model))
    assert pieces.held_model(model) is held()
    search = decontamination._search_udf(SimpleNamespace(value=[("a", b"one two")]), 13).func
    found, = search(iter([(pa.array(["zero one two"]), pa.nulls(1))]))
    assert found[0].as_py()["n_hit"] == 2
    gc.collect()
    assert held() is None
