"""Session sizing for large inputs."""

from tabloom import session


def test_partitions_grow_with_input_and_never_drop_below_two_per_core():
    assert session.shuffle_partitions_for(0, 8) == 16
    assert session.shuffle_partitions_for(100 * 1024**4, 8000) == 409600
    conf = session.scale_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == session.TARGET_PARTITION_BYTES
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = session.scale_conf(10 * 1024**2, 8)
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 1024**2


def test_settings_apply_to_a_running_session(spark):
    keys = list(session.scale_conf(0, 1))
    before = {k: spark.conf.get(k, None) for k in keys}
    session.apply_scale_conf(spark, 10 * 1024**3, 8)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == str(session.BROADCAST_LIMIT_BYTES)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
