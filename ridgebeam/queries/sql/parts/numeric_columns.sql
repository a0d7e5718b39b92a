lot_area, lot_frontage, first_flr_sf, second_flr_sf, three_ssn_porch, bedroom_abv_gr,
bsmt_fin_sf1, bsmt_fin_sf2, bsmt_full_bath, bsmt_half_bath, bsmt_unf_sf, enclosed_porch,
fireplaces, full_bath, garage_area, garage_cars, gr_liv_area, half_bath, kitchen_abv_gr,
low_qual_fin_sf, mas_vnr_area, misc_val, mo_sold, open_porch_sf, overall_cond, overall_qual,
pool_area, screen_porch, total_bsmt_sf, tot_rms_abv_grd, wood_deck_sf
