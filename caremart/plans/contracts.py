"""Declared columns of the staged extracts that keep every raw field, as DDL text."""

from __future__ import annotations

STG_LOCATIONS = """
id bigint, accept_assignment int, billpublicname string, created_at timestamp_ntz, datestart date, default_list_ca
int, defaultclientcashps_id bigint, description string, dosespot_id bigint, eie int, entity_id bigint,
excludefromautoloc int, excludefromgroups int, ext_loc_name string, facilityaddress string, facilitycity string,
facilityfax string, facilityphone string, facilitystate string, facilitytype string, facilityzip string, irsignoff_id
bigint, isactive int, isattendingprovider int, isbhworks int, isbillinginfo int, iscard int, ismentalhealth int,
isnoclinicalservices int, isowned int, ispaytonpi int, isprimary int, issamm int, issoberliving int, isstatus int,
istelehealth int, locationtype string, meddir_id bigint, medfiltertype string, multipletaxonomies int, name string,
orgname string, orgshortname string, paytosame int, paytostate string, paytozip string, precog_delta_key string,
sfname string, slname string, staff_id bigint, table_locations_precog_key string, tz string, updated_at timestamp_ntz,
use_alt_address int, precog_delta_version bigint
"""

STG_CENSUS = """
id bigint, accruedamount double, admission_id bigint, age int, alias string, astatus_luby_id bigint, astatus string,
authorizedamount double, bed_id bigint, bednumber string, billedamount double, chargekey string, client_id bigint,
created_at timestamp_ntz, dateagencyadmission date, datedc date, datedoc date, datepgmadmission date, dateprojdc date,
datereview date, dayspresent int, dctype_id bigint, dob date, dom int, doy int, dtastatus string, eie int, episode_id
bigint, flagcolor string, flags string, fname string, fnamelname string, gender string, inquiry_id bigint, isallergy
int, isauthorized int, isautocharge int, isbillable int, ischarged int, iscovered int, isdc int, isflag int, ispending
int, issupplemental int, lname string, lnamefname string, location_id bigint, location string, mname string, mo int,
mrn string, noauthrequired int, nonbillableamount double, payor string, payortype string, pgm_id bigint, pgmname
string, precog_delta_key string, pricouns string, pridxcode string, rate double, reforg string, refperson string,
refsrc string, room_id bigint, roomnumber string, sessionsauth int, sessionsgroup int, sessionsind int, staff_id
bigint, status string, table_census_precog_key string, unit_id bigint, unitname string, updated_at timestamp_ntz, yr
int, precog_delta_version bigint
"""
