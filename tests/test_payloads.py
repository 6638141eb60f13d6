"""Partner payloads: exactly one JSON object each, numbers as delivered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from unifeed.operators.conform import conform_lines
from unifeed.sources.feeds import PARTNER, is_json_object, raw_fields


def lines(spark, *payloads):
    return spark.createDataFrame([("D1", i, p) for i, p in enumerate(payloads)], "delivery_id string, record_pos int, payload string")


def test_only_one_whole_object_counts(spark):
    texts = ['{"id": "1"}', ' {"a": {"b": [1]}}\n', "{}", '{"id": "1"} junk', '{"id": "1"}{"id": "2"}', '{"id": "1"}, {"id": "2"}',
             '["a"]', '"a"', "7", "", " ", None, '{"id": "1"', '{"id": "1"}] junk']
    found = lines(spark, *texts).orderBy("record_pos").select(is_json_object(F.col("payload"))).collect()
    assert [r[0] for r in found] == [True] * 3 + [False] * 11


@pytest.mark.parametrize("payload", ['{"id": "1", "dob": null} junk', '{"id": "1"}{"id": "2"}', "[]"])
def test_other_payloads_fail_the_load(spark, payload):
    with pytest.raises(Exception, match="not one JSON object"):
        conform_lines(lines(spark, payload), PARTNER).collect()


def test_numbers_keep_their_text(spark):
    rows = raw_fields(lines(
        spark,
        '{"id": 12345678901234567890, "zipCode": 1.10, "plan": 7e2, "ssnLast4": -5, "firstName": "a \\"1\\": 2", "dob": null}',
        '{"id": "02", "zipCode": "01.10", "notes": "at: 5", "plan": {"n": 1.10}, "lastName": true}'), PARTNER).orderBy("line_no").collect()
    a, b = rows
    assert (a["id"], a["zipCode"], a["plan"], a["ssnLast4"]) == ("12345678901234567890", "1.10", "7e2", "-5")
    assert a["firstName"] == 'a "1": 2' and a["dob"] is None and a["lastName"] is None
    assert (b["id"], b["zipCode"], b["lastName"]) == ("02", "01.10", "true")
