SELECT id_table_census AS id,
       accruedamount_table_census AS accruedamount,
       admission_id_table_census AS admission_id,
       age_table_census AS age,
       alias_table_census AS alias,
       astatus_luby_id_table_census AS astatus_luby_id,
       astatus_table_census AS astatus,
       authorizedamount_table_census AS authorizedamount,
       bed_id_table_census AS bed_id,
       bednumber_table_census AS bednumber,
       billedamount_table_census AS billedamount,
       chargekey_table_census AS chargekey,
       client_id_table_census AS client_id,
       created_at_table_census AS created_at,
       dateagencyadmission_table_census AS dateagencyadmission,
       datedc_table_census AS datedc,
       datedoc_table_census AS datedoc,
       datepgmadmission_table_census AS datepgmadmission,
       dateprojdc_table_census AS dateprojdc,
       datereview_table_census AS datereview,
       dayspresent_table_census AS dayspresent,
       dctype_id_table_census AS dctype_id,
       dob_table_census AS dob,
       dom_table_census AS dom,
       doy_table_census AS doy,
       dtastatus_table_census AS dtastatus,
       eie_table_census AS eie,
       episode_id_table_census AS episode_id,
       flagcolor_table_census AS flagcolor,
       flags_table_census AS flags,
       fname_table_census AS fname,
       fnamelname_table_census AS fnamelname,
       gender_table_census AS gender,
       inquiry_id_table_census AS inquiry_id,
       isallergy_table_census AS isallergy,
       isauthorized_table_census AS isauthorized,
       isautocharge_table_census AS isautocharge,
       isbillable_table_census AS isbillable,
       ischarged_table_census AS ischarged,
       iscovered_table_census AS iscovered,
       isdc_table_census AS isdc,
       isflag_table_census AS isflag,
       ispending_table_census AS ispending,
       issupplemental_table_census AS issupplemental,
       lname_table_census AS lname,
       lnamefname_table_census AS lnamefname,
       location_id_table_census AS location_id,
       location_table_census AS location,
       mname_table_census AS mname,
       mo_table_census AS mo,
       mrn_table_census AS mrn,
       noauthrequired_table_census AS noauthrequired,
       nonbillableamount_table_census AS nonbillableamount,
       payor_table_census AS payor,
       payortype_table_census AS payortype,
       pgm_id_table_census AS pgm_id,
       pgmname_table_census AS pgmname,
       precog_delta_key_table_census AS precog_delta_key,
       pricouns_table_census AS pricouns,
       pridxcode_table_census AS pridxcode,
       rate_table_census AS rate,
       reforg_table_census AS reforg,
       refperson_table_census AS refperson,
       refsrc_table_census AS refsrc,
       room_id_table_census AS room_id,
       roomnumber_table_census AS roomnumber,
       sessionsauth_table_census AS sessionsauth,
       sessionsgroup_table_census AS sessionsgroup,
       sessionsind_table_census AS sessionsind,
       staff_id_table_census AS staff_id,
       status_table_census AS status,
       table_census_precog_key,
       unit_id_table_census AS unit_id,
       unitname_table_census AS unitname,
       updated_at_table_census AS updated_at,
       yr_table_census AS yr,
       precog_delta_version_table_census AS precog_delta_version
FROM table_census
