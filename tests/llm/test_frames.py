from unittest.mock import Mock

import pytest

from tillhouse.llm.frames import heap_given_back


@pytest.mark.parametrize(("heap_after", "collections"), [(300, 0), (400, 0), (500, 1)])
def test_triggers_gc_only_when_heap_grows(heap_after, collections):
    session = Mock()
    runtime = session._jvm.java.lang.Runtime.getRuntime()
    runtime.totalMemory.return_value = 400
    with heap_given_back(session):
        runtime.totalMemory.return_value = heap_after
    assert runtime.gc.call_count == collections
