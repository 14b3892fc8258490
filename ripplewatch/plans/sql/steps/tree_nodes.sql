-- The deployed trees. `slot` is the place of a split's feature in the model's input list.
SELECT
    model_nodes.*,
    coalesce(
        feature_no + 1,
        list_position(
            ['v_out_mean', 'v_out_std', 'v_ripple_pkpk_mean', 'temp_heatsink_mean'], feature_name
        )
    ) AS slot
FROM model_nodes LEFT JOIN model_scaler USING (feature_name)
