"""Declared schemas of the raw inputs, as Spark DDL."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

LISTINGS_DDL = (
    "listing_id BIGINT, scrape_id STRING, scraped_date DATE, host_id BIGINT, host_name STRING, "
    "host_since STRING, host_is_superhost STRING, host_neighbourhood STRING, listing_neighbourhood STRING, "
    "property_type STRING, room_type STRING, accommodates DOUBLE, price DOUBLE, has_availability STRING, "
    "availability_30 DOUBLE, number_of_reviews DOUBLE, review_scores_rating DOUBLE, "
    "review_scores_accuracy DOUBLE, review_scores_cleanliness DOUBLE, review_scores_checkin DOUBLE, "
    "review_scores_communication DOUBLE, review_scores_value DOUBLE, ingestion_timestamp TIMESTAMP_NTZ"
)

# Census G01 count groups in table order; each has male, female and persons
# counts named <group>_m, <group>_f and <group>_p.
CENSUS_G01_GROUPS = (
    "tot_p", "age_0_4_yr", "age_5_14_yr", "age_15_19_yr", "age_20_24_yr", "age_25_34_yr",
    "age_35_44_yr", "age_45_54_yr", "age_55_64_yr", "age_65_74_yr", "age_75_84_yr", "age_85ov",
    "counted_census_night_home", "count_census_nt_ewhere_aust", "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is", "indig_bth_abor_torres_st_is", "indigenous_p_tot",
    "birthplace_australia", "birthplace_elsewhere", "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang", "australian_citizen", "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14", "age_psns_att_edu_inst_15_19", "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov", "high_yr_schl_comp_yr_12_eq", "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq", "high_yr_schl_comp_yr_9_eq", "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch", "count_psns_occ_priv_dwgs", "count_persons_other_dwgs",
)
CENSUS_G01_DDL = ", ".join(
    ["lga_code_2016 STRING"]
    + [f"{g}_{s} BIGINT" for g in CENSUS_G01_GROUPS for s in ("m", "f", "p")]
    + ["ingestion_timestamp TIMESTAMP_NTZ"]
)

CENSUS_G02_DDL = (
    "lga_code_2016 STRING, median_age_persons DOUBLE, median_mortgage_repay_monthly DOUBLE, "
    "median_tot_prsnl_inc_weekly DOUBLE, median_rent_weekly DOUBLE, median_tot_fam_inc_weekly DOUBLE, "
    "average_num_psns_per_bedroom DOUBLE, median_tot_hhd_inc_weekly DOUBLE, average_household_size DOUBLE, "
    "ingestion_timestamp TIMESTAMP_NTZ"
)
NSW_LGA_CODE_DDL = "lga_code STRING, lga_name STRING, ingestion_timestamp TIMESTAMP_NTZ"
NSW_LGA_SUBURB_DDL = "lga_name STRING, suburb_name STRING, ingestion_timestamp TIMESTAMP_NTZ"
TRENDING_VIDEOS_DDL = (
    "file_path STRING, video_id STRING, title STRING, publishedat STRING, channelid STRING, "
    "channeltitle STRING, categoryid STRING, trending_date STRING, view_count STRING, likes STRING, "
    "dislikes STRING, comment_count STRING, comments_disabled STRING"
)
VIDEO_CATEGORIES_DDL = "file_path STRING, body STRING"
MOVIE_REVIEWS_DDL = "id_review BIGINT, cid BIGINT, review_str STRING"

DECLARED = {
    "listings": LISTINGS_DDL,
    "census_lga_g01": CENSUS_G01_DDL,
    "census_lga_g02": CENSUS_G02_DDL,
    "nsw_lga_code": NSW_LGA_CODE_DDL,
    "nsw_lga_suburb": NSW_LGA_SUBURB_DDL,
    "trending_videos": TRENDING_VIDEOS_DDL,
    "video_categories": VIDEO_CATEGORIES_DDL,
    "movie_reviews": MOVIE_REVIEWS_DDL,
}


def declared_schema(spark: SparkSession, name: str) -> StructType:
    """The declared schema of a raw table as a ``StructType``."""
    return spark.createDataFrame([], DECLARED[name]).schema
