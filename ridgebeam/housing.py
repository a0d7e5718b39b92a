"""Column roles and declared schemas of the home valuation tables."""

from __future__ import annotations

from dataclasses import replace

from ridgebeam.roles import Roles

# Numeric home features, in table order: areas, lengths, counts, ratings and month sold.
NUMERIC_COLUMNS = tuple("""
    lot_area lot_frontage first_flr_sf second_flr_sf three_ssn_porch bedroom_abv_gr bsmt_fin_sf1
    bsmt_fin_sf2 bsmt_full_bath bsmt_half_bath bsmt_unf_sf enclosed_porch fireplaces full_bath
    garage_area garage_cars gr_liv_area half_bath kitchen_abv_gr low_qual_fin_sf mas_vnr_area
    misc_val mo_sold open_porch_sf overall_cond overall_qual pool_area screen_porch total_bsmt_sf
    tot_rms_abv_grd wood_deck_sf
    """.split())

# Categorical home features, in table order: types, grades, locations and years.
CATEGORICAL_COLUMNS = tuple("""
    condition1 condition2 land_contour land_slope lot_config lot_shape ms_sub_class ms_zoning
    neighborhood sale_condition alley bldg_type bsmt_cond bsmt_exposure bsmt_fin_type1
    bsmt_fin_type2 bsmt_qual central_air electrical exter_cond exterior1st exterior2nd exter_qual
    fence fireplace_qu foundation functional garage_cond garage_finish garage_qual garage_type
    heating heating_qc house_style kitchen_qual mas_vnr_type misc_feature paved_drive pool_qc
    roof_matl roof_style sale_type street utilities garage_yr_blt year_built year_remod_add
    """.split())

HOMES = Roles("home_id", NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, "sale_price")
LISTINGS = replace(HOMES, key="listing_id")

FEATURE_TYPES = {
    **dict.fromkeys(NUMERIC_COLUMNS, "int"),
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
    **dict.fromkeys(("lot_frontage", "mas_vnr_area"), "double"),
    **dict.fromkeys(
        ("ms_sub_class", "garage_yr_blt", "year_built", "year_remod_add"), "int"
    ),
}
HOME_TYPES = {
    "home_id": "bigint",
    **FEATURE_TYPES,
    "yr_sold": "int",
    "remarks": "string",
    "sale_price": "double",
}
HOME_COLUMNS = tuple(HOME_TYPES)

LISTINGS_SCHEMA = (
    "listing_id bigint, revision int, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items())
)
CLOSINGS_SCHEMA = (
    "closing_id bigint, listing_id bigint, sale_price double, "
    "closed_at timestamp_ntz, received_at timestamp_ntz"
)
ESTIMATES_SCHEMA = (
    "home_id bigint, run_id bigint, attempt int, split_name string, prediction double, "
    "scored_at timestamp_ntz"
)

# Feature vector size of externally supplied sparse training files.
SPARSE_WIDTH = 585
