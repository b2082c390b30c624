"""Who a campaign reaches: full device profiles, devices like those that clicked, and shared audiences."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.devices import device_id, slot_tag
from adlens.operators.campaigns import CLICK, HAS_ORDER, IMPRESSION
from adlens.operators.devices import identified_devices, with_device_id
from adlens.session import checkpoint_dir

#: Log columns whose value is a tag by itself, under the column's name.
TAG_COLUMNS = ("appid", "channelid", "client", "networkmannername", "ispname", "provincename", "cityname")
#: Every type of tag. While tags are counted, a type goes by its place here.
TAG_TYPES = ("slot", *TAG_COLUMNS, "keyword")
#: Classes that tags are hashed into as features of a device.
TAG_CLASSES = 256
#: log2 of the hashes a theta sketch keeps: exact up to 16,384 devices, then about 0.8 % standard error.
SKETCH_BITS = 14


def audience_profile(log: DataFrame) -> DataFrame:
    """``device_id, tag_type, tag, cnt``: how many of a device's records carry each tag.

    Tags are the ad-slot type, the values of TAG_COLUMNS and each keyword, which
    counts once for a record. NULL and '' are no tags. The log is read once: every
    record is unpivoted into its tags, which are counted within each task before
    the shuffle. Tag types are shuffled as one-byte numbers and named afterwards.
    """
    tag = lambda kind, value: F.struct(F.lit(TAG_TYPES.index(kind)).cast("byte").alias("kind"), value.alias("tag"))
    keywords = F.transform(F.array_distinct(F.split(F.coalesce("keywords", F.lit("")), "[|]")), lambda word: tag("keyword", word))
    single = F.array(tag("slot", slot_tag()), *(tag(c, F.col(c).cast("string")) for c in TAG_COLUMNS))
    tagged = log.select(device_id().alias("device_id"), F.inline(F.concat(single, keywords)))
    counted = tagged.where("device_id IS NOT NULL AND tag <> ''").groupBy("device_id", "kind", "tag").agg(F.count("*").alias("cnt"))
    return counted.select("device_id", F.get(F.array(*map(F.lit, TAG_TYPES)), "kind").alias("tag_type"), "tag", "cnt")


def profile_vectors(log: DataFrame, classes: int = TAG_CLASSES) -> DataFrame:
    """``device_id, features``: the shares of a device's tags by hashed class, whatever its volume."""
    tagged = audience_profile(log).withColumn("class", F.pmod(F.xxhash64("tag_type", "tag"), F.lit(classes)).cast("int"))
    counted = tagged.groupBy("device_id", "class").agg(F.sum("cnt").alias("cnt"))
    # At most one entry per class is gathered for a device.
    devices = counted.groupBy("device_id").agg(F.sum("cnt").alias("total"), F.map_from_entries(F.collect_list(F.struct("class", "cnt"))).alias("cnts"))
    share = lambda c: F.coalesce(F.element_at("cnts", c), F.lit(0)) / F.col("total")
    return devices.select("device_id", array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), share)).alias("features"))


def busiest_advertiser(log: DataFrame) -> int | None:
    """The advertiser whose ads were clicked on most devices; the least id among equals."""
    clicked = identified_devices(with_device_id(log.where(CLICK).where("advertisersid IS NOT NULL")))
    per_advertiser = clicked.groupBy("advertisersid").agg(F.count_distinct("device_id").alias("devices"))
    first = per_advertiser.orderBy(F.desc("devices"), "advertisersid").first()
    return first and first["advertisersid"]


def lookalikes(log: DataFrame, advertiser: int | None = None, reg: float = 0.01) -> DataFrame:
    """``advertisersid, device_id, clicked, likeness, top_percent`` for every device with other traffic.

    Devices that clicked the advertiser's ads are the only known members of its
    audience; any other device may belong to it or not. A logistic model tells the
    known members from the rest by their traffic outside this advertiser's ads. Its
    chance of being a *known* member is then divided by the mean chance of known
    members that were held out, which gives ``likeness``, the chance of being a
    member at all. ``top_percent`` ranks the devices that have not clicked: 1 for the
    most alike hundredth, up to 100, equals together; NULL for those that have. Without ``advertiser``,
    the one with most clicking devices is taken. No clicks give no rows.
    """
    advertiser = busiest_advertiser(log) if advertiser is None else advertiser
    checkpoint_dir(log.sparkSession)
    own = F.col("advertisersid").eqNullSafe(F.lit(advertiser))
    members = identified_devices(with_device_id(log.where(CLICK).where(own))).select("device_id", F.lit(1.0).alias("label")).distinct()
    devices = profile_vectors(log.where(~own)).join(members, "device_id", "left").na.fill(0.0, ["label"]).checkpoint(eager=True)
    held_out = F.pmod(F.xxhash64("device_id"), F.lit(5)) == 0
    if devices.where(~held_out).select("label").distinct().count() < 2:
        return devices.where("false").select(
            F.lit(advertiser).cast("int").alias("advertisersid"), "device_id", (F.col("label") == 1).alias("clicked"),
            F.col("label").alias("likeness"), F.lit(None).cast("int").alias("top_percent"),
        )
    model = LogisticRegression(regParam=reg, maxIter=50).fit(devices.where(~held_out))
    scored = model.transform(devices).withColumn("known", vector_to_array("probability")[1])
    mean = F.avg(F.when(held_out, F.col("known")))
    rate, any_rate = scored.where("label = 1").agg(mean, F.avg("known")).first()
    cuts = scored.where("label = 0").agg(F.percentile_approx("known", [n / 100 for n in range(1, 100)], 10_000)).first()[0] or []
    above = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut > F.col("known")))
    return scored.select(
        F.lit(advertiser).cast("int").alias("advertisersid"), "device_id", (F.col("label") == 1).alias("clicked"),
        F.least(F.lit(1.0), F.col("known") / (rate or any_rate)).alias("likeness"), F.when(F.col("label") == 0, above + 1).alias("top_percent"),
    )


def audience_overlap(log: DataFrame) -> DataFrame:
    """Estimated audiences of each two orders of an advertiser, and the devices that both reached.

    Each order's devices are folded into a theta sketch of bounded size, and only
    sketches are joined and intersected. Audiences that fit the sketch are exact.
    """
    shown = identified_devices(with_device_id(log.where(IMPRESSION).where(HAS_ORDER)))
    orders = shown.groupBy("advertisersid", "adorderid").agg(F.theta_sketch_agg("device_id", SKETCH_BITS).alias("sketch"))
    checkpoint_dir(log.sparkSession)
    one = orders.checkpoint(eager=True)
    other = one.select(F.col("advertisersid").alias("_advertiser"), F.col("adorderid").alias("other_adorderid"), F.col("sketch").alias("_sketch"))
    pairs = one.join(other, one["advertisersid"].eqNullSafe(other["_advertiser"]) & (one["adorderid"] < other["other_adorderid"]))
    return pairs.select(
        "advertisersid", "adorderid", "other_adorderid",
        F.theta_sketch_estimate("sketch").alias("devices"), F.theta_sketch_estimate("_sketch").alias("other_devices"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "_sketch")).alias("shared_devices"),
    )
