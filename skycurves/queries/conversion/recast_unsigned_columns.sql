SELECT det_id,
    ((catflags & 32767) - (catflags & 32768))::SMALLINT AS catflags_signed,
    ((expid & 2147483647) - (expid & 2147483648))::INT AS expid_signed,
    catflags_signed <> catflags OR expid_signed <> expid AS wrapped
FROM sourcedata
