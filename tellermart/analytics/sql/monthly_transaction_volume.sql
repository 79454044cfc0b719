FROM ${monthly_volume_refresh}
