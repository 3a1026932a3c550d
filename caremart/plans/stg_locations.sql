SELECT id_table_locations AS id,
       accept_assignment_table_locations AS accept_assignment,
       billpublicname_table_locations AS billpublicname,
       created_at_table_locations AS created_at,
       datestart_table_locations AS datestart,
       default_list_ca_table_locations AS default_list_ca,
       defaultclientcashps_id_table_locations AS defaultclientcashps_id,
       description_table_locations AS description,
       dosespot_id_table_locations AS dosespot_id,
       eie_table_locations AS eie,
       entity_id_table_locations AS entity_id,
       excludefromautoloc_table_locations AS excludefromautoloc,
       excludefromgroups_table_locations AS excludefromgroups,
       ext_loc_name_table_locations AS ext_loc_name,
       facilityaddress_table_locations AS facilityaddress,
       facilitycity_table_locations AS facilitycity,
       facilityfax_table_locations AS facilityfax,
       facilityphone_table_locations AS facilityphone,
       facilitystate_table_locations AS facilitystate,
       facilitytype_table_locations AS facilitytype,
       facilityzip_table_locations AS facilityzip,
       irsignoff_id_table_locations AS irsignoff_id,
       isactive_table_locations AS isactive,
       isattendingprovider_table_locations AS isattendingprovider,
       isbhworks_table_locations AS isbhworks,
       isbillinginfo_table_locations AS isbillinginfo,
       iscard_table_locations AS iscard,
       ismentalhealth_table_locations AS ismentalhealth,
       isnoclinicalservices_table_locations AS isnoclinicalservices,
       isowned_table_locations AS isowned,
       ispaytonpi_table_locations AS ispaytonpi,
       isprimary_table_locations AS isprimary,
       issamm_table_locations AS issamm,
       issoberliving_table_locations AS issoberliving,
       isstatus_table_locations AS isstatus,
       istelehealth_table_locations AS istelehealth,
       locationtype_table_locations AS locationtype,
       meddir_id_table_locations AS meddir_id,
       medfiltertype_table_locations AS medfiltertype,
       multipletaxonomies_table_locations AS multipletaxonomies,
       name_table_locations AS name,
       orgname_table_locations AS orgname,
       orgshortname_table_locations AS orgshortname,
       paytosame_table_locations AS paytosame,
       paytostate_table_locations AS paytostate,
       paytozip_table_locations AS paytozip,
       precog_delta_key_table_locations AS precog_delta_key,
       sfname_table_locations AS sfname,
       slname_table_locations AS slname,
       staff_id_table_locations AS staff_id,
       table_locations_precog_key,
       tz_table_locations AS tz,
       updated_at_table_locations AS updated_at,
       use_alt_address_table_locations AS use_alt_address,
       precog_delta_version_table_locations AS precog_delta_version
FROM table_locations
