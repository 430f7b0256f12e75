"""Landed files and the category mapping."""

import pytest

from civicstar.operators.categories import validate_seed
from tests.builders import  seed_df


def test_mapping_with_repeated_labels_is_rejected(spark):
    crack = ("Roads", "Upkeep", "Crack", "Crack", None)
    assert validate_seed(seed_df(spark, [crack, (*crack[:2], "Hole", "Crack", None)])).count() == 2
    with pytest.raises(ValueError, match="repeats label tuples.*Crack"):
        validate_seed(seed_df(spark, [crack, (*crack[:3], "Other", "App")]))
