SELECT * REPLACE (
    [entry FOR entry IN mjd_g IF entry IS NOT NULL] AS mjd_g,
    [entry FOR entry IN mag_g IF entry IS NOT NULL] AS mag_g,
    [entry FOR entry IN magerr_g IF entry IS NOT NULL] AS magerr_g,
    [entry FOR entry IN psfflux_g IF entry IS NOT NULL] AS psfflux_g,
    [entry FOR entry IN psffluxerr_g IF entry IS NOT NULL] AS psffluxerr_g,
    [entry FOR entry IN catflags_g IF entry IS NOT NULL] AS catflags_g,
    [entry FOR entry IN expid_g IF entry IS NOT NULL] AS expid_g,
    [entry FOR entry IN rcid_g IF entry IS NOT NULL] AS rcid_g,
    [entry FOR entry IN fieldid_g IF entry IS NOT NULL] AS fieldid_g,
    [entry FOR entry IN xpos_g IF entry IS NOT NULL] AS xpos_g,
    [entry FOR entry IN ypos_g IF entry IS NOT NULL] AS ypos_g,
    [entry FOR entry IN mjd_r IF entry IS NOT NULL] AS mjd_r,
    [entry FOR entry IN mag_r IF entry IS NOT NULL] AS mag_r,
    [entry FOR entry IN magerr_r IF entry IS NOT NULL] AS magerr_r,
    [entry FOR entry IN psfflux_r IF entry IS NOT NULL] AS psfflux_r,
    [entry FOR entry IN psffluxerr_r IF entry IS NOT NULL] AS psffluxerr_r,
    [entry FOR entry IN catflags_r IF entry IS NOT NULL] AS catflags_r,
    [entry FOR entry IN expid_r IF entry IS NOT NULL] AS expid_r,
    [entry FOR entry IN rcid_r IF entry IS NOT NULL] AS rcid_r,
    [entry FOR entry IN fieldid_r IF entry IS NOT NULL] AS fieldid_r,
    [entry FOR entry IN xpos_r IF entry IS NOT NULL] AS xpos_r,
    [entry FOR entry IN ypos_r IF entry IS NOT NULL] AS ypos_r,
    [entry FOR entry IN mjd_i IF entry IS NOT NULL] AS mjd_i,
    [entry FOR entry IN mag_i IF entry IS NOT NULL] AS mag_i,
    [entry FOR entry IN magerr_i IF entry IS NOT NULL] AS magerr_i,
    [entry FOR entry IN psfflux_i IF entry IS NOT NULL] AS psfflux_i,
    [entry FOR entry IN psffluxerr_i IF entry IS NOT NULL] AS psffluxerr_i,
    [entry FOR entry IN catflags_i IF entry IS NOT NULL] AS catflags_i,
    [entry FOR entry IN expid_i IF entry IS NOT NULL] AS expid_i,
    [entry FOR entry IN rcid_i IF entry IS NOT NULL] AS rcid_i,
    [entry FOR entry IN fieldid_i IF entry IS NOT NULL] AS fieldid_i,
    [entry FOR entry IN xpos_i IF entry IS NOT NULL] AS xpos_i,
    [entry FOR entry IN ypos_i IF entry IS NOT NULL] AS ypos_i
)
FROM build_object_light_curves
