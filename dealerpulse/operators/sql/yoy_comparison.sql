-- Aug 2026 against Aug 2025 sales per dealer attribute set and listed category (NULL or blank label is
-- Unknown; the stored text Unknown is not), on every attribute set ever seen.
WITH l AS (
    SELECT DISTINCT ON (line_id) line_id, dealer_code, country, dealer_master_country, region, dealer_city,
           district_area, invoice_date, aftersales_category, coalesce(net_amount, sales_actual, 0) AS amt
    FROM invoice_lines
    WHERE (invoice_date >= DATE '2026-08-01' AND invoice_date < DATE '2026-09-01')
       OR (invoice_date >= DATE '2025-08-01' AND invoice_date < DATE '2025-09-01')
), lc AS (
    SELECT *, CASE WHEN invoice_date >= DATE '2026-08-01' THEN 'cy' ELSE 'ly' END AS period,
           CASE WHEN aftersales_category IS NULL OR trim(aftersales_category) = '' THEN 'Unknown'
                WHEN aftersales_category = 'Unknown' THEN NULL ELSE aftersales_category END AS category
    FROM l
), attrs AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area FROM invoice_lines
), u AS (
    SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area, category, period, amt FROM lc
    UNION ALL
    SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area, NULL, NULL, NULL FROM attrs
), w AS (
    SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
        CAST(coalesce(sum(CASE WHEN category = 'Brake Systems' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Brake_Systems,
        CAST(coalesce(sum(CASE WHEN category = 'Brake Systems' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Brake_Systems_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Filters and Fluids' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Filters_and_Fluids,
        CAST(coalesce(sum(CASE WHEN category = 'Filters and Fluids' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Filters_and_Fluids_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Lighting' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Lighting,
        CAST(coalesce(sum(CASE WHEN category = 'Lighting' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Lighting_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Body Panels' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Body_Panels,
        CAST(coalesce(sum(CASE WHEN category = 'Body Panels' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Body_Panels_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Glass and Mirrors' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Glass_and_Mirrors,
        CAST(coalesce(sum(CASE WHEN category = 'Glass and Mirrors' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Glass_and_Mirrors_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Suspension' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Suspension,
        CAST(coalesce(sum(CASE WHEN category = 'Suspension' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Suspension_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Steering' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Steering,
        CAST(coalesce(sum(CASE WHEN category = 'Steering' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Steering_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Exhaust' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Exhaust,
        CAST(coalesce(sum(CASE WHEN category = 'Exhaust' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Exhaust_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Cooling' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Cooling,
        CAST(coalesce(sum(CASE WHEN category = 'Cooling' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Cooling_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Ignition' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Ignition,
        CAST(coalesce(sum(CASE WHEN category = 'Ignition' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Ignition_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Batteries' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Batteries,
        CAST(coalesce(sum(CASE WHEN category = 'Batteries' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Batteries_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Belts and Chains' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Belts_and_Chains,
        CAST(coalesce(sum(CASE WHEN category = 'Belts and Chains' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Belts_and_Chains_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Engine Internals' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Engine_Internals,
        CAST(coalesce(sum(CASE WHEN category = 'Engine Internals' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Engine_Internals_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Transmission' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Transmission,
        CAST(coalesce(sum(CASE WHEN category = 'Transmission' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Transmission_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Clutch' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Clutch,
        CAST(coalesce(sum(CASE WHEN category = 'Clutch' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Clutch_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Fuel Systems' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Fuel_Systems,
        CAST(coalesce(sum(CASE WHEN category = 'Fuel Systems' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Fuel_Systems_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Sensors' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Sensors,
        CAST(coalesce(sum(CASE WHEN category = 'Sensors' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Sensors_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Wiring' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Wiring,
        CAST(coalesce(sum(CASE WHEN category = 'Wiring' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Wiring_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Climate Control' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Climate_Control,
        CAST(coalesce(sum(CASE WHEN category = 'Climate Control' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Climate_Control_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Seats and Trim' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Seats_and_Trim,
        CAST(coalesce(sum(CASE WHEN category = 'Seats and Trim' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Seats_and_Trim_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Infotainment' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Infotainment,
        CAST(coalesce(sum(CASE WHEN category = 'Infotainment' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Infotainment_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Roof Systems' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Roof_Systems,
        CAST(coalesce(sum(CASE WHEN category = 'Roof Systems' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Roof_Systems_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Towing (Accessories)' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Towing_Accessories,
        CAST(coalesce(sum(CASE WHEN category = 'Towing (Accessories)' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Towing_Accessories_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Care Products (Accessories)' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Care_Products_Accessories,
        CAST(coalesce(sum(CASE WHEN category = 'Care Products (Accessories)' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Care_Products_Accessories_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Heritage Parts' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Heritage_Parts,
        CAST(coalesce(sum(CASE WHEN category = 'Heritage Parts' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Heritage_Parts_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Tools and Workshop' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Tools_and_Workshop,
        CAST(coalesce(sum(CASE WHEN category = 'Tools and Workshop' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Tools_and_Workshop_LY,
        CAST(coalesce(sum(CASE WHEN category = 'Unknown' AND period = 'cy' THEN amt END), 0) AS DECIMAL(18,2)) AS Unknown,
        CAST(coalesce(sum(CASE WHEN category = 'Unknown' AND period = 'ly' THEN amt END), 0) AS DECIMAL(18,2)) AS Unknown_LY
    FROM u GROUP BY dealer_code, country, dealer_master_country, region, dealer_city, district_area
)
SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
    Brake_Systems, Brake_Systems_LY,
    CASE WHEN CAST(Brake_Systems_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Brake_Systems - Brake_Systems_LY AS DOUBLE) / CAST(Brake_Systems_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Brake_Systems - Brake_Systems_LY AS DOUBLE) / CAST(Brake_Systems_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Brake_Systems_YOY_PCT,
    Filters_and_Fluids, Filters_and_Fluids_LY,
    CASE WHEN CAST(Filters_and_Fluids_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Filters_and_Fluids - Filters_and_Fluids_LY AS DOUBLE) / CAST(Filters_and_Fluids_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Filters_and_Fluids - Filters_and_Fluids_LY AS DOUBLE) / CAST(Filters_and_Fluids_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Filters_and_Fluids_YOY_PCT,
    Lighting, Lighting_LY,
    CASE WHEN CAST(Lighting_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Lighting - Lighting_LY AS DOUBLE) / CAST(Lighting_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Lighting - Lighting_LY AS DOUBLE) / CAST(Lighting_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Lighting_YOY_PCT,
    Body_Panels, Body_Panels_LY,
    CASE WHEN CAST(Body_Panels_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Body_Panels - Body_Panels_LY AS DOUBLE) / CAST(Body_Panels_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Body_Panels - Body_Panels_LY AS DOUBLE) / CAST(Body_Panels_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Body_Panels_YOY_PCT,
    Glass_and_Mirrors, Glass_and_Mirrors_LY,
    CASE WHEN CAST(Glass_and_Mirrors_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Glass_and_Mirrors - Glass_and_Mirrors_LY AS DOUBLE) / CAST(Glass_and_Mirrors_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Glass_and_Mirrors - Glass_and_Mirrors_LY AS DOUBLE) / CAST(Glass_and_Mirrors_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Glass_and_Mirrors_YOY_PCT,
    Suspension, Suspension_LY,
    CASE WHEN CAST(Suspension_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Suspension - Suspension_LY AS DOUBLE) / CAST(Suspension_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Suspension - Suspension_LY AS DOUBLE) / CAST(Suspension_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Suspension_YOY_PCT,
    Steering, Steering_LY,
    CASE WHEN CAST(Steering_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Steering - Steering_LY AS DOUBLE) / CAST(Steering_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Steering - Steering_LY AS DOUBLE) / CAST(Steering_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Steering_YOY_PCT,
    Exhaust, Exhaust_LY,
    CASE WHEN CAST(Exhaust_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Exhaust - Exhaust_LY AS DOUBLE) / CAST(Exhaust_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Exhaust - Exhaust_LY AS DOUBLE) / CAST(Exhaust_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Exhaust_YOY_PCT,
    Cooling, Cooling_LY,
    CASE WHEN CAST(Cooling_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Cooling - Cooling_LY AS DOUBLE) / CAST(Cooling_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Cooling - Cooling_LY AS DOUBLE) / CAST(Cooling_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Cooling_YOY_PCT,
    Ignition, Ignition_LY,
    CASE WHEN CAST(Ignition_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Ignition - Ignition_LY AS DOUBLE) / CAST(Ignition_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Ignition - Ignition_LY AS DOUBLE) / CAST(Ignition_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Ignition_YOY_PCT,
    Batteries, Batteries_LY,
    CASE WHEN CAST(Batteries_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Batteries - Batteries_LY AS DOUBLE) / CAST(Batteries_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Batteries - Batteries_LY AS DOUBLE) / CAST(Batteries_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Batteries_YOY_PCT,
    Belts_and_Chains, Belts_and_Chains_LY,
    CASE WHEN CAST(Belts_and_Chains_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Belts_and_Chains - Belts_and_Chains_LY AS DOUBLE) / CAST(Belts_and_Chains_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Belts_and_Chains - Belts_and_Chains_LY AS DOUBLE) / CAST(Belts_and_Chains_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Belts_and_Chains_YOY_PCT,
    Engine_Internals, Engine_Internals_LY,
    CASE WHEN CAST(Engine_Internals_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Engine_Internals - Engine_Internals_LY AS DOUBLE) / CAST(Engine_Internals_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Engine_Internals - Engine_Internals_LY AS DOUBLE) / CAST(Engine_Internals_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Engine_Internals_YOY_PCT,
    Transmission, Transmission_LY,
    CASE WHEN CAST(Transmission_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Transmission - Transmission_LY AS DOUBLE) / CAST(Transmission_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Transmission - Transmission_LY AS DOUBLE) / CAST(Transmission_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Transmission_YOY_PCT,
    Clutch, Clutch_LY,
    CASE WHEN CAST(Clutch_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Clutch - Clutch_LY AS DOUBLE) / CAST(Clutch_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Clutch - Clutch_LY AS DOUBLE) / CAST(Clutch_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Clutch_YOY_PCT,
    Fuel_Systems, Fuel_Systems_LY,
    CASE WHEN CAST(Fuel_Systems_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Fuel_Systems - Fuel_Systems_LY AS DOUBLE) / CAST(Fuel_Systems_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Fuel_Systems - Fuel_Systems_LY AS DOUBLE) / CAST(Fuel_Systems_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Fuel_Systems_YOY_PCT,
    Sensors, Sensors_LY,
    CASE WHEN CAST(Sensors_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Sensors - Sensors_LY AS DOUBLE) / CAST(Sensors_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Sensors - Sensors_LY AS DOUBLE) / CAST(Sensors_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Sensors_YOY_PCT,
    Wiring, Wiring_LY,
    CASE WHEN CAST(Wiring_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Wiring - Wiring_LY AS DOUBLE) / CAST(Wiring_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Wiring - Wiring_LY AS DOUBLE) / CAST(Wiring_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Wiring_YOY_PCT,
    Climate_Control, Climate_Control_LY,
    CASE WHEN CAST(Climate_Control_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Climate_Control - Climate_Control_LY AS DOUBLE) / CAST(Climate_Control_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Climate_Control - Climate_Control_LY AS DOUBLE) / CAST(Climate_Control_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Climate_Control_YOY_PCT,
    Seats_and_Trim, Seats_and_Trim_LY,
    CASE WHEN CAST(Seats_and_Trim_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Seats_and_Trim - Seats_and_Trim_LY AS DOUBLE) / CAST(Seats_and_Trim_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Seats_and_Trim - Seats_and_Trim_LY AS DOUBLE) / CAST(Seats_and_Trim_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Seats_and_Trim_YOY_PCT,
    Infotainment, Infotainment_LY,
    CASE WHEN CAST(Infotainment_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Infotainment - Infotainment_LY AS DOUBLE) / CAST(Infotainment_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Infotainment - Infotainment_LY AS DOUBLE) / CAST(Infotainment_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Infotainment_YOY_PCT,
    Roof_Systems, Roof_Systems_LY,
    CASE WHEN CAST(Roof_Systems_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Roof_Systems - Roof_Systems_LY AS DOUBLE) / CAST(Roof_Systems_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Roof_Systems - Roof_Systems_LY AS DOUBLE) / CAST(Roof_Systems_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Roof_Systems_YOY_PCT,
    Towing_Accessories, Towing_Accessories_LY,
    CASE WHEN CAST(Towing_Accessories_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Towing_Accessories - Towing_Accessories_LY AS DOUBLE) / CAST(Towing_Accessories_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Towing_Accessories - Towing_Accessories_LY AS DOUBLE) / CAST(Towing_Accessories_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Towing_Accessories_YOY_PCT,
    Care_Products_Accessories, Care_Products_Accessories_LY,
    CASE WHEN CAST(Care_Products_Accessories_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Care_Products_Accessories - Care_Products_Accessories_LY AS DOUBLE) / CAST(Care_Products_Accessories_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Care_Products_Accessories - Care_Products_Accessories_LY AS DOUBLE) / CAST(Care_Products_Accessories_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Care_Products_Accessories_YOY_PCT,
    Heritage_Parts, Heritage_Parts_LY,
    CASE WHEN CAST(Heritage_Parts_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Heritage_Parts - Heritage_Parts_LY AS DOUBLE) / CAST(Heritage_Parts_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Heritage_Parts - Heritage_Parts_LY AS DOUBLE) / CAST(Heritage_Parts_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Heritage_Parts_YOY_PCT,
    Tools_and_Workshop, Tools_and_Workshop_LY,
    CASE WHEN CAST(Tools_and_Workshop_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Tools_and_Workshop - Tools_and_Workshop_LY AS DOUBLE) / CAST(Tools_and_Workshop_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Tools_and_Workshop - Tools_and_Workshop_LY AS DOUBLE) / CAST(Tools_and_Workshop_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Tools_and_Workshop_YOY_PCT,
    Unknown, Unknown_LY,
    CASE WHEN CAST(Unknown_LY AS DOUBLE) <> 0 THEN sign(100.0 * CAST(Unknown - Unknown_LY AS DOUBLE) / CAST(Unknown_LY AS DOUBLE)) * floor(abs(100.0 * CAST(Unknown - Unknown_LY AS DOUBLE) / CAST(Unknown_LY AS DOUBLE)) * 100.0 + 0.5) / 100.0 + 0.0 END AS Unknown_YOY_PCT
FROM w WHERE region IN ('Norvania North')
