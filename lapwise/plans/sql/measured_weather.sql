SELECT * REPLACE (
       if(isnan(air_temp), NULL, air_temp) AS air_temp,
       if(isnan(humidity), NULL, humidity) AS humidity,
       if(isnan(pressure), NULL, pressure) AS pressure,
       if(isnan(track_temp), NULL, track_temp) AS track_temp,
       if(isnan(wind_speed), NULL, wind_speed) AS wind_speed)
FROM session_weather
