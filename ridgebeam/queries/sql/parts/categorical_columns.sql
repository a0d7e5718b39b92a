condition1, condition2, land_contour, land_slope, lot_config, lot_shape, ms_sub_class,
ms_zoning, neighborhood, sale_condition, alley, bldg_type, bsmt_cond, bsmt_exposure,
bsmt_fin_type1, bsmt_fin_type2, bsmt_qual, central_air, electrical, exter_cond, exterior1st,
exterior2nd, exter_qual, fence, fireplace_qu, foundation, functional, garage_cond,
garage_finish, garage_qual, garage_type, heating, heating_qc, house_style, kitchen_qual,
mas_vnr_type, misc_feature, paved_drive, pool_qc, roof_matl, roof_style, sale_type, street,
utilities, garage_yr_blt, year_built, year_remod_add
