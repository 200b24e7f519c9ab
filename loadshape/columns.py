"""Column names shared by operators, models and jobs."""

SERIES_KEYS = ("series_id",)
HALF_HOUR_KEYS = ("sett_date", "sett_period")
SERIES_HALF_HOUR_KEYS = (*SERIES_KEYS, *HALF_HOUR_KEYS)
ZONE_HALF_HOUR_KEYS = ("zone_code", *HALF_HOUR_KEYS)
CALENDAR_COLUMNS = ("name_hol", "id_hol", "dow", "doy", "moy")

# Feature, label and prediction columns of the load shape models. Feature order matches coefficient order.
FEATURES = ("sett_period", "id_hol", "dow", "doy", "moy", "dmd_pk", "tmpc")
LABEL = "dmd_coeff"
PREDICTION = "pred_coeff"
