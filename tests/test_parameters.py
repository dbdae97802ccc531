"""Job parameters beyond the defaults."""

from pyspark.sql import functions as F

from wagerlens.operators import catalog, reports
from wagerlens.sources.tables import read_table


def test_active_game_by_id(spark, small):
    games = read_table(spark, small, "game_catalog")
    assert [r.id for r in catalog.active_games(games, "dice").collect()] == ["dice"]
    inactive = [r.id for r in games.filter(~F.col("is_active")).collect()]
    assert all(catalog.active_games(games, g).count() == 0 for g in inactive)
    assert catalog.active_games(games, "Dice").count() == 0


def test_history_page_offset_and_single_player(spark, medium):
    rounds = read_table(spark, medium, "game_rounds")
    first = reports.history_page(rounds, limit=5, user_id=900000017).orderBy("position").collect()
    second = reports.history_page(rounds, limit=5, offset=5, user_id=900000017).orderBy("position").collect()
    assert [r.position for r in first] == [1, 2, 3, 4, 5] and [r.position for r in second] == [6, 7, 8, 9, 10]
    everyone = reports.history_page(rounds, limit=10, user_id=900000017).orderBy("position").collect()
    assert [r.id for r in first + second] == [r.id for r in everyone]
    assert reports.history_page(rounds, limit=0).filter(F.col("position") > 50).count() == 0


def test_filter_history_by_game_and_outcome(spark, medium):
    rounds = read_table(spark, medium, "game_rounds")
    wins = reports.filter_history(rounds, game_id="dice", outcome="win")
    losses = reports.filter_history(rounds, game_id="dice", outcome="loss")
    everything = reports.filter_history(rounds, game_id="dice", outcome="anything")
    assert wins.filter(~F.col("is_win") | (F.col("game_id") != "dice")).count() == 0
    assert losses.filter(F.col("is_win")).count() == 0
    assert wins.count() + losses.count() == everything.count()


def test_leaderboard_limit_and_exclusions(spark, medium):
    people = read_table(spark, medium, "players")
    top = reports.leaderboard(people, limit=3, exclude_ids=()).collect()
    assert [r.rank for r in top] == [1, 2, 3]
    assert all(a.total_won >= b.total_won for a, b in zip(top, top[1:]))
    leader = top[0].user_id
    assert leader not in {r.user_id for r in reports.leaderboard(people, limit=3, exclude_ids=(leader,)).collect()}


def test_seed_catalog_and_house_account_are_insert_if_absent(spark, small, tmp_path):
    games = read_table(spark, small, "game_catalog")
    seeded = catalog.seed_catalog(games)
    assert seeded.count() == games.count()
    assert sorted(map(tuple, catalog.seed_catalog(seeded).collect()), key=repr) == \
        sorted(map(tuple, seeded.collect()), key=repr)
    partial = games.filter(F.col("id") != "dice")
    refilled = {r.id: r for r in catalog.seed_catalog(partial).collect()}
    assert refilled["dice"].is_active and refilled["dice"].min_bet == 100
    assert refilled["roulette"].is_active is False
    people = read_table(spark, small, "players")
    without_house = people.filter(F.col("id") != catalog.HOUSE_ACCOUNT_ID)
    assert catalog.seed_players(people).count() == people.count()
    restored = catalog.seed_players(without_house).filter(F.col("id") == catalog.HOUSE_ACCOUNT_ID).first()
    assert restored is not None and restored.is_admin
    catalog.write_seeded(games, people, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "game_catalog")).count() == games.count()
