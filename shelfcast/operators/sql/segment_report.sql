-- needs: latest_features
SELECT product_id, abc_class, xyz_class, abc_xyz_class, demand_cov FROM latest_features
