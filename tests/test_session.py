import pytest

from orderloom.session import configured, map_concurrently, get_unset_defaults
from tests.failing import Stopped

OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"


def test_config_is_restored_after_exception(spark):
    with pytest.raises(Stopped), configured(spark, {OPEN_COST_CONF_KEY: "64k"}):
        raise Stopped
    assert spark.conf.get(OPEN_COST_CONF_KEY, None) is None


def test_defaults_do_not_override_explicit_config(spark):
    with configured(spark, {OPEN_COST_CONF_KEY: "1m"}), configured(
        spark, get_unset_defaults(spark, {OPEN_COST_CONF_KEY: "64k"})
    ):
        assert spark.conf.get(OPEN_COST_CONF_KEY) == "1m"


def test_map_concurrently_preserves_input_order(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [30, 1, 20]) == [
        30,
        1,
        20,
    ]
