import gc
import weakref

from cradlewatch.workers import freeze_imports


def test_freeze_imports_leaves_later_objects_garbage_collectable(spark):
    def check_gc_state(_):
        class CyclicObject:
            pass

        freeze_imports()
        obj = CyclicObject()
        obj.itself, weak_ref = obj, weakref.ref(obj)
        freeze_imports()
        del obj
        gc.collect()
        return gc.get_freeze_count() > 0, weak_ref() is None

    assert spark.sparkContext.parallelize([0], 1).map(check_gc_state).collect() == [
        (True, True)
    ]
