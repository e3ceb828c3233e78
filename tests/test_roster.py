"""Shop rosters from text and JSON replies, and their deduplication."""
from datetime import datetime

from pyspark.sql import functions as F

from twinbook.sources import roster

SCHEMA = "reply_id BIGINT, user_key STRING, user_ord INT, tool_name STRING, body STRING, fetched_at TIMESTAMP"

# Roster replies made up for the test: shop names and ids are invented.
TEXT_A = ("Shops you can query:\n\n- sid: 7, 店铺名: Shop-A, 国家: 加拿大(CA)\n"
          "- SID：8，店铺名：Shop-B，国家：美国(US)\n"
          "- sid: 9, shop_name: Shop-C, country: Germany (DE)\n"
          "  sid:10 , Shop-D , FR\n"
          "no shop on this line\n")
TEXT_B = "- sid: 10, 店铺名: Shop-D2, 国家: 法国(FR)\n- sid: 11, 店铺名: Shop-E, 国家: 日本(JP)"
JSON_A = ('{"code": 0, "data": {"code": 1, "data": ['
          '{"sid": 7, "profile_id": "p7", "alias": "Shop-A", "country": "CA"},'
          '{"s_id": "8", "profileId": "p8", "name": "Shop-B", "country_code": "US"},'
          '{"id": 9, "profile_id": null, "shop_name": "Shop-C", "region": "DE"},'
          '{"marketplace_id": "M1"}]}}')
ERROR = '{"code": 102, "data": null, "error_details": ["token expired"]}'


def _replies(spark):
    rows = [(1, "ua", 1, "shop_list", TEXT_A, None), (2, "ua", 1, "ad_shop_list", JSON_A, None),
            (3, "ub", 2, "shop_list", TEXT_B, None), (4, "ub", 2, "ad_shop_list", ERROR, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_text_lines(spark):
    got = [(r["line_ord"], r["sid"], r["name"], r["country"])
           for r in roster.roster_from_text(_replies(spark)).where(F.col("reply_id") == 1)
           .orderBy("line_ord").collect()]
    assert got == [(2, "7", "Shop-A", "CA"), (3, "8", "Shop-B", "US"),
                   (4, "9", "Shop-C", "DE"), (5, "10", "Shop-D", "FR")]


def test_json_aliases_and_rejects(spark):
    rows = {r["record_ord"]: r for r in roster.normalize_roster(_replies(spark)).collect()}
    assert (rows[0]["sid"], rows[0]["profile_id"], rows[0]["name"]) == ("7", "p7", "Shop-A")
    assert (rows[1]["sid"], rows[1]["profile_id"], rows[1]["country"]) == ("8", "p8", "US")
    assert rows[2]["profile_id"] is None and rows[2]["country"] == "DE"
    assert rows[3]["rejected"] is True and not rows[0]["rejected"]


def test_first_user_owns_a_shared_shop(spark):
    shops = {r["shop_key"]: r for r in roster.dedupe_roster(_replies(spark), "shop_list").collect()}
    assert shops["10"]["user_key"] == "ua" and shops["10"]["name"] == "Shop-D"
    assert shops["11"]["user_key"] == "ub"
    ad = roster.dedupe_roster(_replies(spark), "ad_shop_list").collect()
    assert sorted(r["shop_key"] for r in ad) == ["7", "8", "9"]


def test_each_users_latest_answer_counts(spark):
    """Made-up replies: an older list and a later error don't count; the first user keeps a shared shop."""
    def reply(number, user, order, body, day):
        return number, user, order, "shop_list", body, datetime(2026, 1, day)
    rows = [reply(1, "ua", 1, "- sid: 1, name: Old, country: DE", 1),
            reply(2, "ua", 1, "- sid: 2, name: New, country: DE\nSID： 3， name: Also， country: (FR)", 2),
            reply(3, "ua", 1, ERROR, 3), reply(4, "ub", 2, "sid:3, Third, IT\nresidue: 9\nsid: 4, Fourth, IT", 1)]
    shops = roster.dedupe_roster(spark.createDataFrame(rows, SCHEMA), "shop_list").collect()
    assert {(r.sid, r.user_key, r.country) for r in shops} == {("2", "ua", "DE"), ("3", "ua", "FR"), ("4", "ub", "IT")}
