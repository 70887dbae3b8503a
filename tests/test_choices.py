"""Ratings learnt from choices against Newton's method over the same listings."""

from __future__ import annotations

import numpy as np
import pytest

from estatelake.plans import choices


def test_no_choices_give_equal_ratings(spark):
    assert choices.preference_weights(spark.createDataFrame([], "id long, d array<double>")) == [0.0] * 20
