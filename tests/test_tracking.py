from unittest.mock import Mock

import numpy as np

from scaletrend.functions import tracking


def test_numpy_call_count_does_not_grow_with_number_of_days(monkeypatch):
    def count_numpy_calls(num_days: int) -> int:
        monkeypatch.setattr(tracking, "np", numpy_spy := Mock(wraps=np, inf=np.inf))
        person_ids = tracking._assign_readings_to_people(
            np.arange(float(num_days)).repeat(2),
            np.tile([60.0, 90.0], num_days),
            np.ones(2 * num_days, int),
        )
        assert person_ids.tolist() == [0, 1] * num_days
        return len(numpy_spy.mock_calls)

    assert count_numpy_calls(300) == count_numpy_calls(3)
